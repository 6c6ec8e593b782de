"""Repeatable sampling and splitting, shuffling, per-group limits and training batches.

Nothing here uses ``df.sample`` or ``randomSplit``: those depend on partitioning and on the
run.  Every decision is a function of a row's key hash, so results nest across rates, stay
stable across runs and never depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN, EVAL, TEST = "train", "eval", "test"
SHARD_ROWS = 1 << 20


def hash_sample(df: DataFrame, chance: Column | str, rate: float) -> DataFrame:
    """Keep rows whose selection chance is strictly below ``rate`` (NULL is never kept)."""
    chance_col = F.col(chance) if isinstance(chance, str) else chance
    return df.where(chance_col < F.lit(float(rate)))


def split_by_chance(chance: Column | str, rate: float, fraction: float) -> Column:
    """'eval' when the chance is above ``rate * fraction``, else 'train' (the cut is train)."""
    chance_col = F.col(chance) if isinstance(chance, str) else chance
    cut = float(rate) * float(fraction)
    return F.when(chance_col > F.lit(cut), F.lit(EVAL)).otherwise(F.lit(TRAIN))


def hash_split(df: DataFrame, chance: Column | str, rate: float, fraction: float,
               split_column: str = "split") -> DataFrame:
    """Sample at ``rate`` and label each kept row 'train' or 'eval' by the same chance."""
    return hash_sample(df, chance, rate).withColumn(split_column, split_by_chance(chance, rate, fraction))


# Year ranges of the births splits, inclusive at both ends.
BIRTH_YEAR_SPLITS: dict[str, tuple[int, int]] = {
    TRAIN: (1980, 2004),
    EVAL: (2005, 2007),
    TEST: (2008, 2008),
}


def year_range(split: str, ranges: Mapping[str, tuple[int, int]] = BIRTH_YEAR_SPLITS) -> tuple[int, int]:
    """The inclusive range of a split; an unknown split name is an error."""
    if split not in ranges:
        raise ValueError(f"unknown split {split!r}; expected one of {sorted(ranges)}")
    return ranges[split]


def range_split_column(value: Column | str, ranges: Mapping[str, tuple[int, int]] = BIRTH_YEAR_SPLITS) -> Column:
    """The split whose inclusive range holds the value, or NULL when none does."""
    value_col = F.col(value) if isinstance(value, str) else value
    result = None
    for name, (low, high) in ranges.items():
        condition = value_col.between(low, high)
        result = F.when(condition, F.lit(name)) if result is None else result.when(condition, F.lit(name))
    return result


def range_split(df: DataFrame, value: str, ranges: Mapping[str, tuple[int, int]] = BIRTH_YEAR_SPLITS,
                split_column: str = "split") -> DataFrame:
    """Assign each row the split whose range holds ``value``; rows in no range are dropped.

    One scan serves every split, instead of one query per split.
    """
    low, high = min(r[0] for r in ranges.values()), max(r[1] for r in ranges.values())
    inside = df.where(F.col(value).between(low, high))
    return inside.withColumn(split_column, range_split_column(value, ranges)).where(F.col(split_column).isNotNull())


def shuffle_key(key_columns: Sequence[str], salt: int = 0) -> Column:
    """A salted hash of the row key, used to place and order rows at random but repeatably."""
    return F.xxhash64(F.lit(int(salt)), *[F.col(c) for c in key_columns])


def shuffle_rows(df: DataFrame, key_columns: Sequence[str], salt: int = 0,
                 num_partitions: int | None = None) -> DataFrame:
    """Redistribute rows by a salted hash of their key and order each partition by it.

    Files written afterwards hold no time or key order.  The row multiset is unchanged.
    Without ``num_partitions`` the session's shuffle partitioning (and adaptive coalescing)
    decides the file count.
    """
    h = shuffle_key(key_columns, salt)
    keyed = df.withColumn("_shuffle_key", h)
    if num_partitions:
        keyed = keyed.repartition(num_partitions, "_shuffle_key")
    else:
        keyed = keyed.repartition("_shuffle_key")
    return keyed.sortWithinPartitions("_shuffle_key").drop("_shuffle_key")


def limit_per_group(df: DataFrame, group: str, order: Sequence[Column | str], n: int) -> DataFrame:
    """At most ``n`` rows per group, the first by ``order``.

    ``row_number() <= n`` plans as a partial window group limit: every map task keeps only
    its own first ``n`` rows per group before the shuffle, so a huge group costs no more than
    a small one.
    """
    window = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= n).drop("_rank")


def shard_count(df: DataFrame) -> int:
    """How many shards training rows are dealt into: one per ``SHARD_ROWS`` rows, 8 at least."""
    return max(8, -(-df.count() // SHARD_ROWS))


def with_position(df: DataFrame, order: Sequence[str], position: str = "position") -> DataFrame:
    """Number all rows from 0 in the order of the given columns, without one task seeing them all.

    Rows are divided into ranges and sorted within them; a range starts at the number of rows in
    earlier ranges, a table of one row per task.  The checkpoint keeps the ranges as they are when a
    lost task runs again.  Only rows that are equal in ``order`` can change places between runs.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True)
    # The id is the task's number times 2^33 plus the row's place in the task.
    task = F.shiftright("_id", 33)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    in_task = F.col("_id") - F.shiftleft(F.col("_task"), 33)
    return placed.withColumn("_task", task).join(F.broadcast(starts), "_task").select(
        *df.columns, (F.col("_start") + in_task).alias(position))


def training_batches(df: DataFrame, key_columns: Sequence[str], batch_size: int = 40, epochs: int = 1, seed: int = 0,
                     label: str = "label") -> DataFrame:
    """Shuffled, repeating batches: rows get ``(epoch, batch, position)``.

    Every epoch visits all rows in a new random order, a hash of their key salted with the epoch, and
    batches are consecutive runs of ``batch_size``; only the last one of an epoch can be shorter.  The
    label is moved to its own column ``label`` and the features are gathered in a ``features`` struct.
    Work is divided by ranges of the random order, whose number follows the session's partitions.
    """
    feature_columns = [c for c in df.columns if c != label]
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch")
    rows = df.select(F.struct(*feature_columns).alias("features"), F.col(label).alias("label"), epoch)
    keys = [F.col(f"features.{c}") for c in key_columns]
    numbered = with_position(rows.withColumn("_order", F.xxhash64(F.lit(seed), "epoch", *keys)), ["epoch", "_order"], "_place")
    first = numbered.groupBy("epoch").agg(F.min("_place").alias("_first"))
    place = F.col("_place") - F.col("_first")
    return numbered.join(F.broadcast(first), "epoch").select(
        "epoch", F.floor(place / batch_size).alias("batch"), (place % batch_size).alias("position"), "features", "label")
