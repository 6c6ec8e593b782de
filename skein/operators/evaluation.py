"""Sliced evaluation of binary classifiers: metrics, ROC and PR areas, curves, calibration.

Everything is computed from one *score summary*: examples grouped by slice, label and score
level (the number of thresholds below the score on each grid, plus the calibration bucket),
with counts, prediction sums and log-loss sums.  Its size is bounded by slices x levels, not
by the data, so one pass over the scored rows (partial aggregation on the map side) feeds
every metric, and the windows that build curves run over at most ~10,000 rows per slice.

A slice is a tuple of key columns.  ``with_overall`` adds the slice for all examples
(``is_overall`` true, slice value NULL) next to one slice per value; rows with a NULL value
count only in the overall slice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVE_STEPS = 10000
AUC_THRESHOLDS = 200
CALIBRATION_BUCKETS = 10000
LOG_LOSS_EPSILON = 1e-7
AUC_EPSILON = 1e-7


def _largest_index_below(p: Column, steps: int) -> Column:
    """The largest integer j with j / steps < p, in double arithmetic."""
    j0 = F.ceil(p * F.lit(float(steps))).cast("long") - 1
    down = (j0.cast("double") / F.lit(float(steps))) >= p
    up = ((j0 + 1).cast("double") / F.lit(float(steps))) < p
    return F.when(down, j0 - 1).when(up, j0 + 1).otherwise(j0)


def curve_level(p: Column, steps: int = CURVE_STEPS) -> Column:
    """How many thresholds k / steps (k = 0 .. steps - 1) lie strictly below p."""
    return (F.least(F.greatest(_largest_index_below(p, steps), F.lit(-1)), F.lit(steps - 1)) + 1).cast("long")


def auc_level(p: Column, thresholds: int = AUC_THRESHOLDS) -> Column:
    """How many of the AUC thresholds lie strictly below p.

    The thresholds are -eps, i / (n - 1) for i = 1 .. n - 2, and 1 + eps.
    """
    n = thresholds - 1
    inner = F.least(F.greatest(_largest_index_below(p, n), F.lit(0)), F.lit(n - 1))
    return ((p > F.lit(-AUC_EPSILON)).cast("long") + inner + (p > F.lit(1 + AUC_EPSILON)).cast("long")).cast("long")


def calibration_bucket(p: Column, buckets: int = CALIBRATION_BUCKETS) -> Column:
    """0 below 0, floor(p * buckets) + 1 on [0, 1), buckets + 1 from 1 on."""
    return (F.when(p < 0, F.lit(0))
            .when(p >= 1, F.lit(buckets + 1))
            .otherwise(F.floor(p * F.lit(float(buckets))) + 1)).cast("long")


def log_loss_term(label: Column, p: Column, eps: float = LOG_LOSS_EPSILON) -> Column:
    """-(y ln q + (1 - y) ln(1 - q)) with q = p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    y = label.cast("double")
    return -(y * F.ln(q) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - q))


def score_summary(scored: DataFrame, slice_columns: Sequence[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Counts per slice value, label and score level: the input of every metric here."""
    p = F.col(prediction).cast("double")
    return scored.groupBy(
        *slice_columns,
        F.col(label).cast("long").alias("label"),
        curve_level(p).alias("level"),
        auc_level(p).alias("auc_level"),
        calibration_bucket(p).alias("bucket"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(p).alias("p_sum"),
        F.sum(log_loss_term(F.col(label), p)).alias("loss_sum"),
    )


def sliced_summary(scored: DataFrame, group: Sequence[str], slice_column: str | None, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """The score summary of the overall slice and of every non-NULL slice value, in one pass.

    One aggregation over grouping sets (with and without the slice column): each row is
    counted in its own slice and in the overall slice, and ``grouping()`` tells the overall
    rows apart from rows whose slice value is NULL (those count only overall).
    """
    p = F.col(prediction).cast("double")
    levels = scored.select(
        *group, *([slice_column] if slice_column else []),
        F.col(label).cast("long").alias("label"),
        curve_level(p).alias("level"), auc_level(p).alias("auc_level"), calibration_bucket(p).alias("bucket"),
        p.alias("_p"), log_loss_term(F.col(label), p).alias("_loss"))
    keys = [*group, "label", "level", "auc_level", "bucket"]
    sums = [F.count(F.lit(1)).alias("n"), F.sum("_p").alias("p_sum"), F.sum("_loss").alias("loss_sum")]
    if slice_column is None:
        return levels.groupBy(*keys).agg(*sums).select(*group, F.lit(True).alias("is_overall"), *keys[len(group):],
                                                       "n", "p_sum", "loss_sum")
    summary = levels.groupingSets([[*keys, slice_column], keys], *keys, slice_column).agg(
        *sums, F.grouping(slice_column).alias("_overall"))
    summary = summary.where((F.col("_overall") == 1) | F.col(slice_column).isNotNull())
    return summary.select(*group, (F.col("_overall") == 1).alias("is_overall"), slice_column,
                          "label", "level", "auc_level", "bucket", "n", "p_sum", "loss_sum")


def with_overall(summary: DataFrame, group: Sequence[str], slice_column: str | None) -> DataFrame:
    """Add ``is_overall`` slices: the whole group, and each non-NULL value of ``slice_column``."""
    keys = ["label", "level", "auc_level", "bucket"]
    sums = [F.sum("n").alias("n"), F.sum("p_sum").alias("p_sum"), F.sum("loss_sum").alias("loss_sum")]
    overall = summary.groupBy(*group, *keys).agg(*sums).select(
        *group, F.lit(True).alias("is_overall"),
        *([F.lit(None).cast(summary.schema[slice_column].dataType).alias(slice_column)] if slice_column else []),
        *keys, "n", "p_sum", "loss_sum")
    if slice_column is None:
        return overall
    per_value = summary.where(F.col(slice_column).isNotNull()).select(
        *group, F.lit(False).alias("is_overall"), slice_column, *keys, "n", "p_sum", "loss_sum")
    return overall.unionByName(per_value)


def join_slices(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-slice tables on their slice keys, where a NULL key (the overall slice)
    matches NULL.  Without keys both sides hold one row and are matched on a constant."""
    if not keys:
        return left.withColumn("_slice", F.lit(0)).join(right.withColumn("_slice", F.lit(0)), "_slice", how) \
            .drop("_slice")
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    condition = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"_right_{k}" for k in keys])


def binary_metrics(summary: DataFrame, keys: Sequence[str], threshold_level: int = CURVE_STEPS // 2) -> DataFrame:
    """Count, log loss, accuracy, majority-class accuracy, precision, recall and means per slice.

    A prediction is positive when p > 0.5, i.e. its curve level exceeds ``threshold_level``.
    Ratios with a zero denominator are NULL.
    """
    positive = F.col("level") > threshold_level
    is_one = F.col("label") == 1
    n = F.col("n")
    agg = summary.groupBy(*keys).agg(
        F.sum(n).alias("example_count"),
        F.sum("loss_sum").alias("_loss"),
        F.sum(F.when(positive == is_one, n).otherwise(0)).alias("_correct"),
        F.sum(F.when(positive & is_one, n).otherwise(0)).alias("_tp"),
        F.sum(F.when(positive & ~is_one, n).otherwise(0)).alias("_fp"),
        F.sum(F.when(~positive & is_one, n).otherwise(0)).alias("_fn"),
        F.sum(F.when(is_one, n).otherwise(0)).alias("_pos"),
        F.sum("p_sum").alias("_psum"),
    )
    count = F.col("example_count").cast("double")
    label_mean = F.try_divide(F.col("_pos").cast("double"), count)
    return agg.select(
        *keys,
        F.col("example_count").cast("long").alias("example_count"),
        F.try_divide(F.col("_loss"), count).alias("log_loss"),
        F.try_divide(F.col("_correct").cast("double"), count).alias("accuracy"),
        F.greatest(label_mean, F.lit(1.0) - label_mean).alias("accuracy_baseline"),
        F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fn")).cast("double")).alias("recall"),
        label_mean.alias("label_mean"),
        F.try_divide(F.col("_psum"), count).alias("prediction_mean"),
    )


def confusion_curve(summary: DataFrame, keys: Sequence[str], level: str, thresholds: int) -> DataFrame:
    """``(*keys, k, tp, fp, tn, fn)`` for thresholds k = 0 .. thresholds - 1.

    An example is positive at k when more than k thresholds lie below its score.  The grid
    comes from exploding a sequence per slice (no join of all pairs); the running sums are
    windows over one slice's grid.
    """
    counts = summary.groupBy(*keys, F.col(level).alias("k")).agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("_pos_at"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(F.col("n"))).alias("_neg_at"))
    totals = counts.groupBy(*keys).agg(F.sum("_pos_at").alias("_P"), F.sum("_neg_at").alias("_N"))
    grid = totals.select(*keys, "_P", "_N", F.explode(F.sequence(F.lit(0), F.lit(thresholds - 1))
                                                        .cast("array<bigint>")).alias("k"))
    window = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = join_slices(grid, counts, [*keys, "k"], how="left")
    below_pos = F.sum(F.coalesce(F.col("_pos_at"), F.lit(0))).over(window)
    below_neg = F.sum(F.coalesce(F.col("_neg_at"), F.lit(0))).over(window)
    return joined.select(
        *keys, "k",
        (F.col("_P") - below_pos).cast("long").alias("tp"),
        (F.col("_N") - below_neg).cast("long").alias("fp"),
        below_neg.cast("long").alias("tn"),
        below_pos.cast("long").alias("fn"),
    )


def threshold_curves(summary: DataFrame, keys: Sequence[str], steps: int = CURVE_STEPS) -> DataFrame:
    """Confusion counts, precision and recall at thresholds k / steps."""
    curve = confusion_curve(summary, keys, "level", steps)
    return curve.select(
        *keys, "k", (F.col("k") / F.lit(float(steps))).alias("threshold"), "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def auc_metrics(summary: DataFrame, keys: Sequence[str], thresholds: int = AUC_THRESHOLDS) -> DataFrame:
    """ROC and PR areas by trapezoids over the fixed thresholds.

    ROC is NULL for a one-class slice; PR is NULL without positives.  Precision is 1 where
    nothing is predicted positive.
    """
    curve = confusion_curve(summary, keys, "auc_level", thresholds)
    pos = (F.col("tp") + F.col("fn")).cast("double")
    neg = (F.col("fp") + F.col("tn")).cast("double")
    tpr = F.try_divide(F.col("tp").cast("double"), pos)
    fpr = F.try_divide(F.col("fp").cast("double"), neg)
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")),
                           F.lit(1.0))
    points = curve.select(*keys, "k", tpr.alias("tpr"), fpr.alias("fpr"), precision.alias("prec"),
                          pos.alias("_pos"), neg.alias("_neg"))
    window = Window.partitionBy(*keys).orderBy("k")
    nxt = {c: F.lead(c).over(window) for c in ["tpr", "fpr", "prec"]}
    steps = points.select(
        *keys, "_pos", "_neg",
        ((F.col("fpr") - nxt["fpr"]) * (F.col("tpr") + nxt["tpr"]) / 2).alias("_roc"),
        ((F.col("tpr") - nxt["tpr"]) * (F.col("prec") + nxt["prec"]) / 2).alias("_pr"),
    )
    agg = steps.groupBy(*keys).agg(F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr"),
                                   F.max("_pos").alias("_pos"), F.max("_neg").alias("_neg"))
    return agg.select(
        *keys,
        F.when((F.col("_pos") > 0) & (F.col("_neg") > 0), F.col("_roc")).alias("auc"),
        F.when(F.col("_pos") > 0, F.col("_pr")).alias("auc_precision_recall"),
    )


def calibration_histogram(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Examples, label sum and prediction sum per calibration bucket (non-empty buckets only)."""
    return summary.groupBy(*keys, "bucket").agg(
        F.sum("n").cast("long").alias("example_count"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).cast("long").alias("label_sum"),
        F.sum("p_sum").alias("prediction_sum"),
    )


def sliced_metrics(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Binary metrics and both areas per slice."""
    return join_slices(binary_metrics(summary, keys), auc_metrics(summary, keys), keys, how="left")


def jackknife_intervals(scored: DataFrame, group: Sequence[str], slice_column: str, part: str,
                        metrics: Sequence[str] = ("accuracy", "auc")) -> DataFrame:
    """Each slice's metrics with 95% intervals, from leaving out one ``part`` of the examples at a time.

    ``part`` names a column that deals the examples into a few parts at random.  One pass counts
    examples per slice, part and score level; the metrics without a part come from these counts,
    so neither time nor memory grows with parts x examples.  An interval is NULL for fewer than two
    parts, or where the metric is undefined with or without some part.
    """
    keys = [*group, "is_overall", slice_column]
    half = F.when(F.col("level") > CURVE_STEPS // 2, F.lit(CURVE_STEPS)).otherwise(F.lit(0))
    counts = sliced_summary(scored, [*group, part], slice_column).groupBy(*keys, part, "label", "auc_level", half.alias("level")).agg(
        F.sum("n").alias("n"), F.sum("p_sum").alias("p_sum"), F.sum("loss_sum").alias("loss_sum"))
    counts = counts.withColumn("_parts", F.collect_set(part).over(Window.partitionBy(*keys)))
    left_out = F.explode(F.concat(F.array(F.lit(None)), F.array_except("_parts", F.array(part))))
    without = counts.withColumn("left_out", left_out).drop("_parts").checkpoint(eager=True)
    found = sliced_metrics(without, [*keys, "left_out"])
    each = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in metrics])
    rows = found.select(*keys, "left_out", F.inline(each))
    whole, value = F.col("left_out").isNull(), F.col("value")
    result = rows.groupBy(*keys, "metric").agg(
        F.max(F.when(whole, value)).alias("value"), F.count("left_out").alias("_k"), F.count(F.when(~whole, value)).alias("_defined"),
        F.var_pop(F.when(~whole, value)).alias("_var"))
    # The sum of squares is k times the variance, which leaves (k - 1) times it.
    error = F.when((F.col("_k") >= 2) & (F.col("_k") == F.col("_defined")) & value.isNotNull(), F.sqrt((F.col("_k") - 1) * F.col("_var")))
    return result.select(*keys, "metric", "value", (value - 1.96 * error).alias("low"), (value + 1.96 * error).alias("high"))


def select_slice(results: DataFrame, filters: dict[str, object] | None = None,
                 overall: bool | None = None) -> DataFrame:
    """Pick stored results: the overall slice, one column's slices, or one value."""
    out = results
    if overall is not None and "is_overall" in results.columns:
        out = out.where(F.col("is_overall") == F.lit(overall))
    for column, value in (filters or {}).items():
        out = out.where(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return out


def metric_name(name: str) -> str:
    """Lower case, with every character outside a-z and 0-9 replaced by '-'."""
    return re.sub(r"[^a-z0-9]", "-", name.lower())


def export_metrics(metrics: DataFrame, keys: Sequence[str], chosen: Sequence[str] | None = None) -> DataFrame:
    """One row per key and chosen metric: normalised ``name`` and ``value`` (None keeps all)."""
    value_columns = [c for c in metrics.columns if c not in keys]
    names = list(chosen) if chosen else value_columns
    stack = F.array(*[F.struct(F.lit(c).alias("_raw"), F.col(c).cast("double").alias("value")) for c in names])
    long = metrics.select(*keys, F.inline(stack))
    normalised = F.regexp_replace(F.lower(F.col("_raw")), "[^a-z0-9]", "-")
    return long.select(*keys, normalised.alias("name"), "value")
