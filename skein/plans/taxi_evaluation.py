"""Evaluation of stored model scores for trips: metrics, areas, curves, calibration, export.

Scored examples are the distinct score rows with a prediction, joined to the distinct trips
they score.  Trips are aggregated by their key (copies collapse, and the join reuses that
partitioning); exact copies of a score collapse after the join, on rows already partitioned
by the trip key, so no further exchange is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.dates import seconds_of, utc_hour
from skein.functions.values import big_tip_label
from skein.operators import evaluation as E
from skein.plans import taxi_preset as P
from skein.session import new_run_dir
from skein.sources.stores import read_store, write_table
from skein.sources.tables import read_table

MODEL_KEYS = ["model_name"]
SLICE_KEYS = ["model_name", "is_overall", "trip_start_hour"]
EXPORTED_METRICS = ["accuracy", "auc", "auc_precision_recall"]
CROSSED_SLICES = [["payment_type"], ["trip_start_hour", "payment_type"]]


def scored_trips(spark: SparkSession, tables: str, extra: Sequence[str] = ()) -> DataFrame:
    """``(model_name, trip_start_hour, label, prediction)`` and ``extra`` trip columns per distinct scored trip.

    ``extra`` may name the trip's key too.
    """
    trips = read_table(spark, tables, P.TRIPS)
    labelled = trips.groupBy("unique_key").agg(
        F.min(utc_hour(seconds_of(trips, "trip_start_timestamp"))).alias("trip_start_hour"),
        F.min(big_tip_label(F.col("tips"), F.col("fare"))).alias("label"),
        *[F.min(c).alias(c) for c in extra if c != "unique_key"],
    )
    scores = (read_table(spark, tables, P.SCORES)
              .where(F.col("prediction").isNotNull())
              .select("score_id", "unique_key", "model_name", "prediction"))
    joined = scores.join(labelled, on="unique_key", how="inner").distinct()
    return joined.select("model_name", "trip_start_hour", "label", "prediction", *extra)


def trip_score_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The bounded score summary per model and start hour, with the overall slices added."""
    return E.sliced_summary(scored_trips(spark, tables), MODEL_KEYS, "trip_start_hour")


def _overall(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("is_overall"))


def binary_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Overall quality of each model's predictions."""
    return E.binary_metrics(_overall(trip_score_summary(spark, tables)), MODEL_KEYS)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC area of each model over the 200 fixed thresholds."""
    return E.auc_metrics(_overall(trip_score_summary(spark, tables)), MODEL_KEYS).select("model_name", "auc")


def pr_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Precision-recall area of each model over the same thresholds."""
    return E.auc_metrics(_overall(trip_score_summary(spark, tables)), MODEL_KEYS).select(
        "model_name", "auc_precision_recall")


def sliced_metrics_table(summary: DataFrame) -> DataFrame:
    """Per model: overall and per-hour count, accuracy, areas and means."""
    return E.sliced_metrics(summary, SLICE_KEYS).select(
        *SLICE_KEYS, "example_count", "accuracy", "auc", "auc_precision_recall", "label_mean", "prediction_mean")


def write_evaluation(spark: SparkSession, summary: DataFrame, keys: list[str], folder: str) -> dict[str, str]:
    """Store metrics, threshold curves and calibration per slice, reloadable by slice.

    The summary is bounded by slices x score levels; it is checkpointed once so the three
    tables do not each recompute the join below it.
    """
    summary = summary.checkpoint(eager=True)
    paths = {"metrics": f"{folder}/metrics", "curves": f"{folder}/threshold_curves",
             "calibration": f"{folder}/calibration"}
    write_table(E.sliced_metrics(summary, keys), paths["metrics"])
    write_table(E.threshold_curves(summary, keys), paths["curves"])
    write_table(E.calibration_histogram(summary, keys), paths["calibration"])
    return paths


def sliced_metrics_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's metrics overall and per start hour, written per slice and read back."""
    folder = new_run_dir(spark, "trip-score-evaluation")
    paths = write_evaluation(spark, trip_score_summary(spark, tables), SLICE_KEYS, folder)
    return read_store(spark, paths["metrics"]).select(
        *SLICE_KEYS, "example_count", "accuracy", "auc", "auc_precision_recall", "label_mean", "prediction_mean")


def crossed_metrics(scored: DataFrame, slices: Sequence[Sequence[str]]) -> DataFrame:
    """Metrics per model and combination of values, for every list of columns in ``slices``.

    A row with NULL in a listed column is in none of that list's slices; columns that a list does
    not name are NULL in its rows.  All lists share one pass over the scored rows.
    """
    columns = list(dict.fromkeys(c for names in slices for c in names))
    summary = E.score_summary(scored, [*MODEL_KEYS, *columns]).checkpoint(eager=True)
    parts = []
    for names in slices:
        metrics = E.sliced_metrics(summary.dropna(subset=list(names)), [*MODEL_KEYS, *names])
        parts.append(metrics.select(
            "model_name", F.lit(",".join(names)).alias("slice_columns"),
            *[F.col(c) if c in names else F.lit(None).cast(summary.schema[c].dataType).alias(c) for c in columns],
            "example_count", "accuracy", "auc", "label_mean", "prediction_mean"))
    return reduce(DataFrame.unionByName, parts)


def crossed_slice_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's metrics by payment type, alone and together with the start hour, stored and read back."""
    folder = new_run_dir(spark, "crossed-slices")
    write_table(crossed_metrics(scored_trips(spark, tables, ["payment_type"]), CROSSED_SLICES), folder)
    return read_store(spark, folder).select(
        "model_name", "slice_columns", "trip_start_hour", "payment_type", "example_count", "accuracy", "auc",
        "label_mean", "prediction_mean")


def threshold_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion counts, precision and recall at 10,000 thresholds per model and slice."""
    return E.threshold_curves(trip_score_summary(spark, tables), SLICE_KEYS)


def calibration_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Examples, labels and predictions per score bucket, model and slice."""
    return E.calibration_histogram(trip_score_summary(spark, tables), SLICE_KEYS)


def select_stored_slice(spark: SparkSession, tables: str, model_name: str = "wide_deep_v1",
                        column: str = "trip_start_hour", value: int = 5) -> DataFrame:
    """Reload stored sliced metrics and pick one model and one slice value."""
    folder = new_run_dir(spark, "trip-score-evaluation")
    paths = write_evaluation(spark, trip_score_summary(spark, tables), SLICE_KEYS, folder)
    stored = read_store(spark, paths["metrics"])
    picked = E.select_slice(stored, {"model_name": model_name, column: value}, overall=False)
    return picked.select("model_name", "trip_start_hour", "example_count", "accuracy", "auc",
                         "auc_precision_recall", "label_mean", "prediction_mean")


def model_metrics(summary: DataFrame) -> DataFrame:
    """Binary metrics and areas per model (overall slices only)."""
    overall = _overall(summary)
    return E.join_slices(E.binary_metrics(overall, MODEL_KEYS), E.auc_metrics(overall, MODEL_KEYS), MODEL_KEYS)


def export_named_metrics(spark: SparkSession, tables: str,
                         chosen: list[str] | None = None) -> DataFrame:
    """Chosen overall metrics per model with normalised names; a metrics file per model."""
    metrics = model_metrics(trip_score_summary(spark, tables))
    exported = E.export_metrics(metrics, MODEL_KEYS, EXPORTED_METRICS if chosen is None else chosen)
    folder = new_run_dir(spark, "trip-score-metrics")
    documents = (exported.groupBy("model_name")
                 .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("name", "value")))).alias("metrics")))
    documents.write.mode("overwrite").partitionBy("model_name").text(folder)
    return exported


# Reference SQL (DuckDB): the distinct scored trips with their label and start hour.
SCORED_TRIPS_SQL = """
WITH trips AS (
  SELECT DISTINCT unique_key,
         CAST(floor(epoch(trip_start_timestamp)) AS BIGINT) % 86400 // 3600 AS trip_start_hour,
         CASE WHEN isnan(CAST(coalesce(tips, 0) AS FLOAT)) OR isnan(CAST(coalesce(fare, 0) AS FLOAT)) THEN 0
              WHEN CAST(coalesce(tips, 0) AS FLOAT) > CAST(coalesce(fare, 0) AS FLOAT) * CAST(0.2 AS FLOAT) THEN 1
              ELSE 0 END AS label
  FROM taxi_trips
)
SELECT s.model_name, t.trip_start_hour, t.label, s.prediction
FROM (SELECT DISTINCT * FROM trip_scores WHERE prediction IS NOT NULL) s
JOIN trips t USING (unique_key)
"""

# Reference SQL (DuckDB): overall binary metrics per model.
BINARY_METRICS_SQL = """
WITH scored AS (""" + SCORED_TRIPS_SQL + """),
q AS (SELECT *, least(greatest(prediction, 1e-7), 1 - 1e-7) AS qp FROM scored)
SELECT model_name,
       count(*) AS example_count,
       avg(-(label * ln(qp) + (1 - label) * ln(1 - qp))) AS log_loss,
       avg(CASE WHEN (prediction > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       greatest(avg(label), 1 - avg(label)) AS accuracy_baseline,
       sum(CASE WHEN prediction > 0.5 AND label = 1 THEN 1 ELSE 0 END)
         / nullif(sum(CASE WHEN prediction > 0.5 THEN 1 ELSE 0 END), 0) AS precision,
       sum(CASE WHEN prediction > 0.5 AND label = 1 THEN 1 ELSE 0 END)
         / nullif(sum(label), 0) AS recall,
       avg(label) AS label_mean,
       avg(prediction) AS prediction_mean
FROM q GROUP BY model_name
"""

# Reference SQL (DuckDB): ROC and PR areas per model over the 200 fixed thresholds.
AREAS_SQL = """
WITH scored AS (""" + SCORED_TRIPS_SQL + """),
th AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / CAST(199 AS DOUBLE) END AS t
       FROM range(200) r(i)),
pts AS (SELECT model_name, i,
               sum(CASE WHEN prediction > t AND label = 1 THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN prediction > t AND label = 0 THEN 1 ELSE 0 END) AS fp,
               sum(label) AS pos, sum(1 - label) AS neg
        FROM scored, th GROUP BY model_name, i),
r AS (SELECT model_name, i, pos, neg,
             tp / nullif(pos, 0) AS tpr, fp / nullif(neg, 0) AS fpr,
             coalesce(tp / nullif(tp + fp, 0), 1.0) AS prec
      FROM pts),
l AS (SELECT *, lead(tpr) OVER w AS ntpr, lead(fpr) OVER w AS nfpr, lead(prec) OVER w AS nprec
      FROM r WINDOW w AS (PARTITION BY model_name ORDER BY i))
SELECT model_name,
       CASE WHEN max(pos) > 0 AND max(neg) > 0 THEN sum((fpr - nfpr) * (tpr + ntpr) / 2) END AS auc,
       CASE WHEN max(pos) > 0 THEN sum((tpr - ntpr) * (prec + nprec) / 2) END AS auc_precision_recall
FROM l GROUP BY model_name
"""

ROC_AUC_SQL = "SELECT model_name, auc FROM (" + AREAS_SQL + ")"
PR_AUC_SQL = "SELECT model_name, auc_precision_recall FROM (" + AREAS_SQL + ")"

# Reference SQL (DuckDB): scored trips in every slice (overall, and per start hour).
SLICED_SCORED_SQL = """
WITH scored AS (""" + SCORED_TRIPS_SQL + """)
SELECT model_name, TRUE AS is_overall, CAST(NULL AS BIGINT) AS trip_start_hour, label, prediction FROM scored
UNION ALL
SELECT model_name, FALSE, trip_start_hour, label, prediction FROM scored WHERE trip_start_hour IS NOT NULL
"""

# Reference SQL (DuckDB): metrics and areas per model and slice.
SLICED_METRICS_BY_HOUR_SQL = """
WITH s AS (""" + SLICED_SCORED_SQL + """),
th AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / CAST(199 AS DOUBLE) END AS t
       FROM range(200) r(i)),
pts AS (SELECT model_name, is_overall, trip_start_hour, i,
               sum(CASE WHEN prediction > t AND label = 1 THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN prediction > t AND label = 0 THEN 1 ELSE 0 END) AS fp,
               sum(label) AS pos, sum(1 - label) AS neg
        FROM s, th GROUP BY ALL),
r AS (SELECT *, tp / nullif(pos, 0) AS tpr, fp / nullif(neg, 0) AS fpr,
             coalesce(tp / nullif(tp + fp, 0), 1.0) AS prec FROM pts),
l AS (SELECT *, lead(tpr) OVER w AS ntpr, lead(fpr) OVER w AS nfpr, lead(prec) OVER w AS nprec
      FROM r WINDOW w AS (PARTITION BY model_name, is_overall, trip_start_hour ORDER BY i)),
areas AS (SELECT model_name, is_overall, trip_start_hour,
                 CASE WHEN max(pos) > 0 AND max(neg) > 0 THEN sum((fpr - nfpr) * (tpr + ntpr) / 2) END AS auc,
                 CASE WHEN max(pos) > 0 THEN sum((tpr - ntpr) * (prec + nprec) / 2) END AS auc_precision_recall
          FROM l GROUP BY ALL),
m AS (SELECT model_name, is_overall, trip_start_hour, count(*) AS example_count,
             avg(CASE WHEN (prediction > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(label) AS label_mean, avg(prediction) AS prediction_mean
      FROM s GROUP BY ALL)
SELECT m.model_name, m.is_overall, m.trip_start_hour, example_count, accuracy, auc, auc_precision_recall,
       label_mean, prediction_mean
FROM m JOIN areas a ON m.model_name = a.model_name AND m.is_overall = a.is_overall
     AND m.trip_start_hour IS NOT DISTINCT FROM a.trip_start_hour
"""

# Reference SQL (DuckDB): confusion counts at thresholds k / 10000 per model and slice.
THRESHOLD_CURVES_SQL = """
WITH s AS (""" + SLICED_SCORED_SQL + """),
g AS (SELECT model_name, is_overall, trip_start_hour, prediction, label FROM s),
k AS (SELECT CAST(i AS BIGINT) AS k, i / CAST(10000 AS DOUBLE) AS threshold FROM range(10000) r(i)),
c AS (SELECT model_name, is_overall, trip_start_hour, k, threshold,
             CAST(sum(CASE WHEN prediction > threshold AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
             CAST(sum(CASE WHEN prediction > threshold AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(sum(CASE WHEN NOT prediction > threshold AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
             CAST(sum(CASE WHEN NOT prediction > threshold AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn
      FROM g, k GROUP BY ALL)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c
"""

# Reference SQL (DuckDB): examples, label sum and prediction sum per calibration bucket.
CALIBRATION_HISTOGRAM_SQL = """
WITH s AS (""" + SLICED_SCORED_SQL + """)
SELECT model_name, is_overall, trip_start_hour,
       CAST(CASE WHEN prediction < 0 THEN 0 WHEN prediction >= 1 THEN 10001
                 ELSE floor(prediction * 10000) + 1 END AS BIGINT) AS bucket,
       count(*) AS example_count, CAST(sum(label) AS BIGINT) AS label_sum, sum(prediction) AS prediction_sum
FROM s GROUP BY ALL
"""

SELECT_STORED_SLICE_SQL = """
SELECT model_name, trip_start_hour, example_count, accuracy, auc, auc_precision_recall, label_mean, prediction_mean
FROM (""" + SLICED_METRICS_BY_HOUR_SQL + """)
WHERE model_name = 'wide_deep_v1' AND NOT is_overall AND trip_start_hour = 5
"""

EXPORT_NAMED_METRICS_SQL = """
WITH m AS (SELECT model_name, accuracy, auc, auc_precision_recall FROM (""" + SLICED_METRICS_BY_HOUR_SQL + """)
           WHERE is_overall)
SELECT model_name, 'accuracy' AS name, accuracy AS value FROM m
UNION ALL SELECT model_name, 'auc', auc FROM m
UNION ALL SELECT model_name, 'auc-precision-recall', auc_precision_recall FROM m
"""

# Reference SQL (DuckDB): per model and slice, the count and the label and prediction means.
SLICE_MEANS_SQL = """
SELECT model_name, is_overall, trip_start_hour, count(*) AS example_count, avg(label) AS label_mean,
       avg(prediction) AS prediction_mean
FROM (""" + SLICED_SCORED_SQL + """) GROUP BY ALL
"""
