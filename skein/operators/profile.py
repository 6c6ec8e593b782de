"""Column profiles: presence, valency, numeric summaries, histograms, strings and top values.

Each profile is computed for every feature at once: one wide aggregation (partial on the map
side, final after one small exchange) turned into one row per feature, so the number of
Spark jobs does not grow with the number of columns.  Text features are counted per distinct
value first; that table feeds distinct counts, mean lengths, top values and domains alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.columns import feature_type_name
from skein.operators.quantiles import approx_quantiles, decile_probs, exact_quantiles, long_values


def _valid(c: Column) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(c), c)


def _unpivot(wide: DataFrame, by: Sequence[str], per_feature: dict[str, dict[str, Column]]) -> DataFrame:
    """Turn one aggregated row per ``by`` group into one row per group and feature."""
    structs = [F.struct(F.lit(name).alias("feature"), *[c.alias(k) for k, c in fields.items()])
               for name, fields in per_feature.items()]
    return wide.select(*by, F.inline(F.array(*structs)))


def presence(df: DataFrame, features: Sequence[str], by: Sequence[str] = (),
             string_type: str = "STRING") -> DataFrame:
    """Per feature: type, row count, present (non-NULL; NaN and '' count) and missing counts."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(features)]
    wide = df.groupBy(*by).agg(*aggs)
    per_feature = {
        c: {
            "type": F.lit(feature_type_name(df.schema[c].dataType, string_type)),
            "num_rows": F.col("_rows"),
            "num_present": F.col(f"_p{i}"),
            "num_missing": F.col("_rows") - F.col(f"_p{i}"),
        }
        for i, c in enumerate(features)
    }
    return _unpivot(wide, by, per_feature)


def numeric_summary(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per numeric feature, over values neither NULL nor NaN: mean, population std, zeros, min, max.

    ``num_nan`` counts NaNs.  For the values inside lists there is ``element_summary``.
    """
    lists = _lists(df, features)
    if lists:
        raise TypeError(f"element_summary describes the values of list features: {lists}")
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        v = _valid(x)
        aggs += [
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_pop(v).alias(f"_std{i}"),
            F.count_if(x == 0).alias(f"_zeros{i}"),
            F.count_if(F.isnan(x)).alias(f"_nan{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
            F.count(v).alias(f"_n{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    per_feature = {
        c: {
            "num_values": F.col(f"_n{i}"),
            "mean": F.col(f"_mean{i}"),
            "std_dev": F.col(f"_std{i}"),
            "num_zeros": F.col(f"_zeros{i}"),
            "num_nan": F.col(f"_nan{i}"),
            "min": F.col(f"_min{i}"),
            "max": F.col(f"_max{i}"),
        }
        for i, c in enumerate(features)
    }
    return _unpivot(wide, by, per_feature)


def medians(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), exact: bool = True,
            accuracy: int = 10000) -> DataFrame:
    """Per feature, the lower median of values neither NULL nor NaN (exact or sketched)."""
    values = long_values(df, features, keep=by)
    if exact:
        q = exact_quantiles(values, [*by, "feature"], "value", [(1, 2)])
    else:
        q = approx_quantiles(values, [*by, "feature"], "value", [0.5], accuracy)
    return q.select(*by, "feature", F.col("value").alias("median"))


def numeric_profile(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Numeric summary plus median, one row per feature; statistics NULL without values."""
    summary = numeric_summary(df, features, by)
    median = medians(df, features, by, exact)
    return summary.join(median, on=[*by, "feature"], how="left")


def equal_width_histogram(df: DataFrame, features: Sequence[str], buckets: int = 10,
                          by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``buckets`` equal-width bins between each feature's min and max.

    Bin ``floor((x - min) / w) + 1`` with ``w = (max - min) / buckets``; the maximum goes to
    the last bin.  A constant feature gets one bin; a feature without values gets none.  A first
    pass finds every feature's bounds, one row each, which are broadcast; a second counts the
    values per bin, so no task sends more than one row per feature and bin.
    """
    values = long_values(df, features, keep=by)
    keys = [*by, "feature"]
    bounds = values.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    bucket = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(buckets)))
    counts = (values.join(F.broadcast(bounds), on=keys)
              .groupBy(*keys, bucket.cast("long").alias("bucket")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*keys, "_lo", "_hi", F.explode(
        F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(buckets)))
        .cast("array<bigint>")).alias("bucket"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    return (grid.join(counts, on=[*keys, "bucket"], how="left")
            .select(*keys, "bucket",
                    (F.col("_lo") + (F.col("bucket") - 1) * w).alias("low"),
                    F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
                    .otherwise(F.col("_lo") + F.col("bucket") * w).alias("high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def quantile_histogram(df: DataFrame, features: Sequence[str], buckets: int = 10, by: Sequence[str] = (),
                       exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Edges of ``buckets`` equal-count bins: edge 0 the minimum, inner edges the lower
    quantiles k/buckets, the last edge the maximum.  Equal edges are kept."""
    values = long_values(df, features, keep=by)
    keys = [*by, "feature"]
    probs = decile_probs(buckets)
    if exact:
        edges = exact_quantiles(values, keys, "value", probs, ends=True)
        edge = F.when(F.col("q") == -1, F.lit(0)).when(F.col("q") == -2, F.lit(buckets)).otherwise(F.col("q") + 1)
        return edges.select(*keys, edge.cast("long").alias("edge"), "value")
    inner = approx_quantiles(values, keys, "value", [k / n for k, n in probs], accuracy)
    inner = inner.select(*keys, (F.col("q") + 1).cast("long").alias("edge"), "value")
    ends = values.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ends = ends.select(*keys, F.inline(F.array(
        F.struct(F.lit(0).cast("long").alias("edge"), F.col("_min").alias("value")),
        F.struct(F.lit(buckets).cast("long").alias("edge"), F.col("_max").alias("value")))))
    return inner.unionByName(ends)


def _lists(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [c for c in features if isinstance(df.schema[c].dataType, T.ArrayType)]


def _elements(features: Sequence[str], data_type: str) -> Column:
    """The single values of all list features as structs of feature and value, for ``inline``."""
    def entry(name: str) -> Callable[[Column], Column]:
        return lambda x: F.struct(F.lit(name).alias("feature"), x.cast(data_type).alias("value"))

    return F.flatten(F.array(*[F.transform(F.coalesce(F.col(c), F.array()), entry(c)) for c in features]))


def string_value_counts(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, feature, value, count)`` for every present value of each text feature.

    Every element of a list is a value.
    """
    lists = _lists(df, features)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                        for c in features if c not in lists])
    if lists:
        entries = F.concat(entries, _elements(lists, "string")) if len(lists) < len(features) else _elements(lists, "string")
    exploded = df.select(*by, F.inline(entries)).where(F.col("value").isNotNull())
    return exploded.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("count"))


def string_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values and mean UTF-8 length per present row, from value counts."""
    return counts.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("unique"),
        (F.sum(F.octet_length("value") * F.col("count")) / F.sum("count")).alias("avg_length"))


def top_values(counts: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent values per feature, ties by value descending in byte order."""
    window = Window.partitionBy(*by, "feature").orderBy(F.desc("count"), F.desc("value"))
    return (counts.withColumn("rank", F.row_number().over(window).cast("long"))
            .where(F.col("rank") <= k).select(*by, "feature", "rank", "value", "count"))


def valency(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per list feature: present and missing rows, min, max, mean and total list length."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        data_type = df.schema[c].dataType
        size = F.size(F.col(c)) if isinstance(data_type, T.ArrayType) else F.when(F.col(c).isNotNull(), F.lit(1))
        present = F.when(F.col(c).isNotNull(), size)
        aggs += [F.count(F.col(c)).alias(f"_p{i}"), F.min(present).alias(f"_min{i}"),
                 F.max(present).alias(f"_max{i}"), F.avg(present).alias(f"_avg{i}"),
                 F.sum(present).alias(f"_sum{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    per_feature = {
        c: {
            "num_present": F.col(f"_p{i}"),
            "num_missing": F.col("_rows") - F.col(f"_p{i}"),
            "min_values": F.col(f"_min{i}").cast("long"),
            "max_values": F.col(f"_max{i}").cast("long"),
            "avg_values": F.col(f"_avg{i}"),
            "total_values": F.col(f"_sum{i}").cast("long"),
        }
        for i, c in enumerate(features)
    }
    return _unpivot(wide, by, per_feature)


def element_summary(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per numeric list feature, over all single values but NULL and NaN: mean, population std, zeros, min, max."""
    values = df.select(*by, F.inline(_elements(features, "double"))).where(~F.isnan("value"))
    return values.groupBy(*by, "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_dev"), F.count_if(F.col("value") == 0).alias("num_zeros"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def length_edges(df: DataFrame, features: Sequence[str], buckets: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Per list feature, the edges of ``buckets`` equal-count bins of its list lengths, smallest first."""
    lengths = df.select(*by, *[F.size(c).alias(c) for c in features])
    edges = quantile_histogram(lengths, features, buckets, by)
    ordered = F.sort_array(F.collect_list(F.struct("edge", F.col("value").cast("long").alias("value"))))
    return edges.groupBy(*by, "feature").agg(ordered["value"].alias("length_edges"))


def number_statistics(df: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Presence of all features and the numeric summary of single-valued numbers, in one pass: one row per group and feature."""
    single = [c for c in features if c not in _lists(df, features) and feature_type_name(df.schema[c].dataType) != "STRING"]
    kinds = {"mean": "double", "std_dev": "double", "num_zeros": "long", "min": "double", "max": "double"}
    aggs, per_feature = [F.count("*").alias("_rows")], {}
    for i, c in enumerate(features):
        aggs.append(F.count(c).alias(f"_present{i}"))
        if c in single:
            x = F.col(c).cast("double")
            v = _valid(x)
            aggs += [F.avg(v).alias(f"_mean{i}"), F.stddev_pop(v).alias(f"_std_dev{i}"), F.count_if(x == 0).alias(f"_num_zeros{i}"),
                     F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        per_feature[c] = {"type": F.lit(feature_type_name(df.schema[c].dataType)), "num_rows": F.col("_rows"), "num_present": F.col(f"_present{i}"),
                          **{name: F.col(f"_{name}{i}") if c in single else F.lit(None).cast(kind) for name, kind in kinds.items()}}
    return _unpivot(df.groupBy(by).agg(*aggs), [by], per_feature)


def example_statistics(df: DataFrame, features: Sequence[str], by: str, counts: DataFrame) -> DataFrame:
    """The statistics saved beside example sets, one row per group and feature.

    Besides presence and numeric summaries, text has distinct values and its mean UTF-8 length, taken
    from ``counts`` (see ``string_value_counts``).  Lists have the same summaries over their single
    values, and min, max, mean, sum and the edges of ten equal-count bins of their lengths.  What
    does not apply to a feature is NULL.
    """
    keys = [by, "feature"]
    lists = _lists(df, features)
    strings = [c for c in features if feature_type_name(df.schema[c].dataType) == "STRING"]
    numeric_lists = [c for c in lists if c not in strings]
    moments = ["mean", "std_dev", "num_zeros", "min", "max"]
    result = number_statistics(df, features, by)
    if numeric_lists:
        inner = element_summary(df, numeric_lists, [by]).select(*keys, *[F.col(c).alias(f"_{c}") for c in moments])
        result = result.join(inner, keys, "left").withColumns({c: F.coalesce(c, f"_{c}") for c in moments})
    if strings:
        result = result.join(string_summary(counts, [by]), keys, "left")
    else:
        result = result.withColumns({"unique": F.lit(None).cast("long"), "avg_length": F.lit(None).cast("double")})
    lengths = {"min_values": "long", "max_values": "long", "avg_values": "double", "total_values": "long",
               "length_edges": "array<long>"}
    if lists:
        sizes = valency(df, lists, [by]).drop("num_present", "num_missing")
        result = result.join(sizes, keys, "left").join(length_edges(df, lists, 10, [by]), keys, "left")
    else:
        result = result.withColumns({c: F.lit(None).cast(kind) for c, kind in lengths.items()})
    return result.select(*keys, "type", "num_rows", "num_present", (F.col("num_rows") - F.col("num_present")).alias("num_missing"),
                         *moments, F.when(F.col("type") == "STRING", F.coalesce("unique", F.lit(0))).cast("long").alias("unique"),
                         "avg_length", *lengths)
