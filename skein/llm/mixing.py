"""Mixing of sources to target weights through a hypergeometric splitting tree.

The words of each source form one stream, its documents in a random but repeatable order.  The
stream is cut into blocks of nearly equal size, and a source's target decides how many of its
permuted blocks the mix takes, more than once if the target exceeds the source.  A binary tree
deals these exact quotas out to the output shards: each node draws how many blocks of every source
go left, as if all its blocks were shuffled.  The shards' draws of a source are neighbouring ranges
of its permuted blocks, so no two shards take the same one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType

from skein.llm.texts import ready, saved, utf8, word_bounds

LARGEST_DRAW = 900_000_000


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; null has none."""
    data, offsets = utf8(texts)
    return pa.array(np.diff(word_bounds(data, offsets)[2]))


def targets(sizes: list[int], weights: tuple[float, ...], share: float, most: float) -> list[float]:
    """Words that each source should give: ``share`` of all words by weight, none above ``most`` times its size.

    ``weights`` repeat over the sources.  What a source cannot give is shared again among the rest.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    found = [0.0] * len(sizes)
    while open_sources:
        unit = left / sum(weight[i] for i in open_sources)
        full = [i for i in open_sources if weight[i] * unit >= most * sizes[i]]
        for i in full or open_sources:
            found[i] = most * sizes[i] if full else weight[i] * unit
        if not full:
            break
        left -= sum(found[i] for i in full)
        open_sources -= set(full)
    return found


def _draw(random: np.random.Generator, counts: np.ndarray, many: int) -> np.ndarray:
    """How many blocks of each source are among ``many`` of all; very large nodes draw in strata."""
    strata = int(counts.sum()) // LARGEST_DRAW + 1
    out, taken = np.zeros_like(counts), 0
    for k in range(strata):
        part = counts * (k + 1) // strata - counts * k // strata
        upto = many * int((counts * (k + 1) // strata).sum()) // max(1, int(counts.sum()))
        out += random.multivariate_hypergeometric(part, min(upto - taken, int(part.sum())), method="marginals")
        taken = int(out.sum())
    return out


def shard_quotas(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First permuted block and number of blocks of each source in one shard.

    Walks from the root of the tree to the shard's leaf.  Each node's draw depends only on the
    seed and the node, so every task finds the same tree.
    """
    low, high, start, counts = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        left = _draw(np.random.default_rng([seed, low, high]), counts, total * (middle - low) // (high - low))
        if shard < middle:
            high, counts = middle, left
        else:
            low, start, counts = middle, start + left, counts - left
    return start, counts


def _row_key(documents: DataFrame):
    """What tells a row from others, also where doc_id is null or repeated; maps cannot be hashed."""
    columns = [f"`{name}`" for name, kind in documents.dtypes if "map<" not in kind and kind != "variant"]
    return F.struct("doc_id", F.xxhash64(*columns, *(F.isnull(name) for name in columns)).alias("hash"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 1024, shard_blocks: int = 1024, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Decide what a mix of ``share`` times all words takes from each document.

    Sources are ordered by code point, null last, and get ``weights`` in turn.  The first result
    has a row per document: doc_id, source, size (words), source_size, target and key, which
    identifies the row.  The second has a row per draw: key, doc_id, row (of the text), epoch, first and last (word
    numbers, the last one excluded), shard and place (random order within the shard).

    Null and blank texts have no words and are never drawn.  Rows that repeat a doc_id are drawn
    each by themselves.  The same input gives the same mix, however it is partitioned.
    """
    spark = ready(documents)
    sized = saved(documents.select("doc_id", "source", word_count("text").alias("size"), _row_key(documents).alias("row"))
                  .withColumn("order", F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("row.hash")), F.lit(seed))), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes, rows = [r[1] for r in sources], sum(r[2] for r in sources)
    wanted = targets(sizes, weights, share, most)
    blocks = [-(-size // block_words) for size in sizes]
    drawn = [target / size * many if size else 0.0 for target, size, many in zip(wanted, sizes, blocks)]
    quotas = np.array([math.ceil(x) for x in drawn], dtype=np.int64)
    shards = max(1, -(-int(quotas.sum()) // shard_blocks))
    steps = []
    for many in blocks:
        step = max(1, int(many * 0.6180339887))
        while math.gcd(step, max(1, many)) > 1:
            step += 1
        steps.append(step)
    table = [(i, r[0], r[1], float(t), b, float(d), int(q), s, max(1, int(q) // shards))
             for i, (r, t, b, d, q, s) in enumerate(zip(sources, wanted, blocks, drawn, quotas, steps))]
    plan = spark.createDataFrame(table, "number int, source string, source_size long, target double, blocks long, "
                                        "drawn double, quota long, step long, cell long")

    bits = min(24, max(4, rows.bit_length() - 14))
    bucket = F.shiftrightunsigned("order", 64 - bits)
    known = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"]).withColumn("bucket", bucket)
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = known.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("number", "bucket").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (known.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["number", "bucket"])
              .withColumn("start", F.col("before") + F.col("within")))
    placed = saved(placed.drop("before", "within", "bucket", "order")
                   .withColumn("key", F.when(F.col("size") > 0, F.struct("number", "start"))), "streams")

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                start, many = shard_quotas(int(shard), shards, quotas, seed)
                yield pd.DataFrame({"number": np.arange(len(quotas), dtype=np.int32), "shard": shard,
                                    "from_rank": start, "to_rank": start + many})

    ranges = (spark.range(shards).mapInPandas(leaves, "number int, shard long, from_rank long, to_rank long")
              .where("to_rank > from_rank").join(plan.select("number", "cell"), "number")
              .withColumn("slot", F.explode(F.expr("sequence(from_rank div cell, (to_rank - 1) div cell)"))).drop("cell"))

    block = F.explode(F.expr("sequence(greatest(0, start * blocks div source_size - 1), "
                             "least(blocks - 1, (start + size) * blocks div source_size + 1))"))
    touched = (placed.where("size > 0 and quota > 0").withColumn("block", block)
               .withColumn("low", F.expr("block * source_size div blocks"))
               .withColumn("high", F.expr("(block + 1) * source_size div blocks"))
               .where("low < start + size and high > start")
               .withColumn("epoch", F.explode(F.expr("sequence(0, cast((quota - 1) div blocks as int))")))
               .withColumn("rank", F.expr("epoch * blocks + block * step % blocks"))
               .withColumn("high", F.expr("case when rank + 1 > drawn then low + cast(round((drawn - rank) * (high - low)) as bigint) else high end"))
               .where("rank < quota").withColumn("slot", F.expr("rank div cell")))
    draws = (touched.join(ranges, ["number", "slot"]).where("rank >= from_rank and rank < to_rank")
             .select("key", "doc_id", "row", "epoch", F.expr("greatest(low, start) - start").alias("first"),
                     F.expr("least(high, start + size) - start").alias("last"), "shard",
                     F.xxhash64("number", "rank", F.lit(seed)).alias("place")).where("first < last"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "key"), draws


@arrow_udf(StringType())
def _words_between(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """The part of each text from one word to another, with the white space between its words."""
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    raw = data.tobytes()
    out = []
    for row, (low, high) in enumerate(zip(firsts.to_pylist(), lasts.to_pylist())):
        at, words = first[row], first[row + 1] - first[row]
        begin = offsets[row] if low == 0 else starts[at + low]
        end = offsets[row + 1] if high == words else ends[at + high - 1]
        out.append(raw[begin:end].decode("utf-8"))
    return pa.array(out, pa.string())


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents, with every column: each row is a part that was drawn in one piece.

    A document appears once per time that it is taken; where only some of its blocks are, its
    text is cut to each run of neighbouring ones.  Rows whose doc_id is null or repeated are
    documents of their own.  Options are those of ``mix_sources``.
    """
    _, draws = mix_sources(documents, **options)
    order = Window.partitionBy("key", "epoch").orderBy("first")
    starts = F.coalesce((F.col("first") != F.lag("last").over(order)).cast("int"), F.lit(1))
    runs = (draws.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
            .groupBy(F.col("row").alias("_row"), "key", "epoch", "run")
            .agg(F.min("first").alias("_first"), F.max("last").alias("_last")))
    unique = documents.withColumn("_row", _row_key(documents)).dropDuplicates(["_row"])
    return (unique.join(runs.select("_row", "_first", "_last"), "_row")
            .withColumn("text", _words_between("text", "_first", "_last")).drop("_row", "_first", "_last"))
