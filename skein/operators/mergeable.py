"""Feature statistics that can be merged: save them per day, and add days up without reading rows again.

Counts, ranges and moments merge exactly.  Medians and distinct counts come from sketches of
bounded size: quantile sketches with a rank error well below one per cent, and distinct-count
sketches with an error of about one per cent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.columns import feature_type_name

QUANTILE_SIZE = 800
DISTINCT_BITS = 14


def mergeable_statistics(df: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """One row per group and feature, in one pass: counts, moments, range and sketches.

    Moments, range and quantiles cover numbers that are neither NULL nor NaN; distinct values are
    counted for text.
    """
    aggs, entries = [F.count("*").alias("_rows")], []
    for i, c in enumerate(features):
        aggs.append(F.count(c).alias(f"_present{i}"))
        fields = {name: F.lit(None).cast(kind) for name, kind in
                  [("mean", "double"), ("spread", "double"), ("min", "double"), ("max", "double"), ("quantiles", "binary"), ("distinct", "binary")]}
        n = F.lit(0).cast("long")
        if feature_type_name(df.schema[c].dataType) == "STRING":
            # The sketch skips empty text, which is a value here.
            aggs.append(F.theta_sketch_agg(F.concat(F.lit("="), F.col(c)), DISTINCT_BITS).alias(f"_distinct{i}"))
            fields["distinct"] = F.col(f"_distinct{i}")
        else:
            v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"), F.var_pop(v).alias(f"_var{i}"), F.min(v).alias(f"_min{i}"),
                     F.max(v).alias(f"_max{i}"), F.kll_sketch_agg_double(v, QUANTILE_SIZE).alias(f"_quantiles{i}")]
            n = F.col(f"_n{i}")
            fields |= {name: F.col(f"_{name}{i}") for name in ("mean", "min", "max", "quantiles")}
            fields["spread"] = F.col(f"_var{i}") * n
        entries.append(F.struct(F.lit(c).alias("feature"), F.col("_rows").alias("num_rows"), F.col(f"_present{i}").alias("num_present"),
                                n.alias("n"), *[value.alias(name) for name, value in fields.items()]))
    return df.groupBy(by).agg(*aggs).select(by, F.inline(F.array(*entries)))


def merged_statistics(saved: DataFrame, by: str) -> DataFrame:
    """Add up saved statistics per group ``by`` and feature, and read the results off.

    Returns num_rows, num_present, mean, std_dev (population), min, max, median and unique.
    """
    keys = [by, "feature"]
    # Squared differences are taken from the merged mean, so that large values lose no digits.
    group = Window.partitionBy(*keys)
    centre = F.try_divide(F.sum(F.col("mean") * F.col("n")).over(group), F.sum("n").over(group).cast("double"))
    centre = F.least(F.greatest(centre, F.min("min").over(group)), F.max("max").over(group))
    apart = saved.withColumn("_mean", centre)
    merged = apart.groupBy(*keys).agg(
        F.sum("num_rows").alias("num_rows"), F.sum("num_present").alias("num_present"), F.sum("n").alias("_n"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("spread") + F.col("n") * (F.col("mean") - F.col("_mean")) * (F.col("mean") - F.col("_mean"))).alias("_spread"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("quantiles").alias("_quantiles"), F.theta_union_agg("distinct", DISTINCT_BITS).alias("_distinct"),
        F.count("distinct").alias("_texts"))
    return merged.select(
        *keys, "num_rows", "num_present", "mean", F.sqrt(F.try_divide(F.col("_spread"), F.col("_n").cast("double"))).alias("std_dev"),
        "min", "max", F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_quantiles", F.lit(0.5))).alias("median"),
        F.when(F.col("_texts") > 0, F.theta_sketch_estimate("_distinct")).cast("long").alias("unique"))


def save_daily(df: DataFrame, features: Sequence[str], day: str, folder: str) -> None:
    """Save the statistics of every day that ``df`` holds; these days replace their earlier ones, others stay.

    ``df`` must hold all rows of its days.
    """
    daily = mergeable_statistics(df, features, day)
    (daily.repartition(day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(folder))
