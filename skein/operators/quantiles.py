"""Exact and approximate quantiles of many columns at once, distributed.

Exact lower quantiles ("the smallest value v with at least p of the values <= v") are found
without holding any group in one task:

1. count each distinct (group, value) with map-side combining, so a hot value costs one row;
2. range-partition the distinct values and cut the lineage with a checkpoint, so each task
   owns one contiguous value range;
3. running counts inside each task, plus per-task totals (one row per task and group) whose
   running offsets are broadcast back: that table's size is bounded by partitions x groups;
4. a value is the p-quantile when its rank interval ``(rank_lo, rank_hi]`` holds ``p * n``.

The approximate path is Spark's bounded-memory ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_fraction(p: float | Fraction | tuple[int, int]) -> Fraction:
    if isinstance(p, tuple):
        return Fraction(p[0], p[1])
    if isinstance(p, Fraction):
        return p
    return Fraction(str(p))


def long_values(df: DataFrame, columns: Sequence[str], feature: str = "feature", value: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with the column's value as a double; NULL and NaN left out."""
    entries = F.array(*[F.struct(F.lit(c).alias(feature), F.col(c).cast("double").alias(value)) for c in columns])
    exploded = df.select(*keep, F.inline(entries))
    return exploded.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float | Fraction | tuple[int, int]],
                    num_partitions: int | None = None, ends: bool = False) -> DataFrame:
    """Exact lower quantiles per group: ``(*group, q, value)`` with ``q`` the index into ``probs``.

    For each probability ``p`` the result is the smallest value with at least ``p * n`` of the
    group's ``n`` values at or below it; ``p`` of 0 is not meaningful here (use ``min``).
    With ``ends`` the minimum (``q`` = -1) and maximum (``q`` = -2) come from the same pass.
    """
    spark = values.sparkSession
    group = list(group)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (counts.repartitionByRange(parts, *[F.col(g) for g in group], F.col(value))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local_window = (Window.partitionBy("_part", *group).orderBy(value)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_cum", F.sum("_n").over(local_window))
    part_totals = ranged.groupBy("_part", *group).agg(F.sum("_n").alias("_pt"))
    offset_window = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part_totals
               .withColumn("_offset", F.coalesce(F.sum("_pt").over(offset_window), F.lit(0)))
               .withColumn("_total", F.sum("_pt").over(Window.partitionBy(*group)))
               .drop("_pt"))
    ranked = local.join(F.broadcast(offsets), on=["_part", *group])
    rank_hi = F.col("_offset") + F.col("_cum")
    rank_lo = rank_hi - F.col("_n")
    fractions = [_as_fraction(p) for p in probs]
    targets = F.array(*[
        F.struct(F.lit(i).cast("long").alias("q"),
                 (F.col("_total").cast("double") * F.lit(fr.numerator) / F.lit(fr.denominator)).alias("t"))
        for i, fr in enumerate(fractions)
    ])
    hits = F.filter(targets, lambda s: (rank_lo.cast("double") < s["t"]) & (rank_hi.cast("double") >= s["t"]))
    if ends:
        edge = F.array(F.struct(F.lit(-1).cast("long").alias("q"), F.lit(0.0).alias("t")),
                       F.struct(F.lit(-2).cast("long").alias("q"), F.lit(0.0).alias("t")))
        edge_hits = F.filter(edge, lambda s: ((s["q"] == -1) & (rank_lo == 0))
                             | ((s["q"] == -2) & (rank_hi == F.col("_total"))))
        hits = F.concat(hits, edge_hits)
    return (ranked.select(*group, F.col(value), F.explode(hits).alias("_hit"))
            .select(*group, F.col("_hit.q").alias("q"), F.col(value)))


def approx_quantiles(values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles per group: ``(*group, q, value)``; rank error about ``n / accuracy``."""
    agg = values.groupBy(*group).agg(
        F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("_qs"))
    return agg.select(*group, F.posexplode("_qs").alias("q", value)).withColumn("q", F.col("q").cast("long"))


def decile_probs(buckets: int = 10) -> list[tuple[int, int]]:
    """The inner edges 1/b, ..., (b-1)/b of ``b`` equal-count buckets."""
    return [(k, buckets) for k in range(1, buckets)]
