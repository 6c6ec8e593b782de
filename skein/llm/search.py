"""Exact top-k search by inner product with a pivot-distance index.

With one more component that gives all vectors the same length, a larger inner product is a
smaller distance, and distances obey the triangle inequality.  Every vector is filed under its
nearest pivot and its distance from it, in rings.  A query first searches its own pivot's rings;
its k-th best score there tells which other rings can still hold a better vector, and only these
are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.texts import ready, saved

PIVOTS = 16
RINGS = 8
BLOCK_ROWS = 2048

_FOUND = "query_id long, vec_id long, score long"


def _matrix(rows: pd.Series | list) -> np.ndarray:
    return np.stack([np.asarray(x, dtype=np.float64) for x in rows])


def _blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of equal keys as blocks of about ``BLOCK_ROWS``: ids and vectors, one after another."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    packed = rows.join(sizes, keys).withColumn("part", part).groupBy(*keys, "part")
    return packed.agg(F.collect_list(F.struct("vec_id", "vector", "least")).alias("rows")).drop("part")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and vector, an array of whole numbers of one length.  A query does not
    find rows with its own vec_id; ties go to the smaller vec_id.  Fewer candidates give fewer
    rows.  Rows with a null id or vector, or a null inside it, take no part; other columns are
    ignored.  Pivots are the vectors with the smallest hashes, so they do not depend on partitions.
    """
    spark = ready(vectors)
    usable = F.expr("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    vectors = vectors.where(usable).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    queries = queries.where(usable).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    pivots = vectors.orderBy(F.xxhash64("vector"), "vec_id").limit(PIVOTS).toPandas()
    if pivots.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    square = F.expr("aggregate(vector, 0L, (sum, x) -> sum + x * x)")
    longest = int(vectors.agg(F.max(square)).first()[0])
    centres = _matrix(pivots["vector"])
    centres = np.hstack([centres, np.sqrt(longest - (centres ** 2).sum(axis=1))[:, None]])

    def place(stored: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if frame.empty:
                    continue
                points = _matrix(frame["vector"])
                extra = np.sqrt(longest - (points ** 2).sum(axis=1)) if stored else np.zeros(len(points))
                points = np.hstack([points, extra[:, None]])
                squares = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
                distance = np.sqrt(np.maximum(squares, 0))
                pivot = distance.argmin(axis=1)
                near = distance[np.arange(len(points)), pivot]
                ring = np.minimum(near / (2 * np.sqrt(longest) + 1e-9) * RINGS * 2, 2 * RINGS - 1).astype(np.int32)
                yield frame.assign(pivot=pivot.astype(np.int32), ring=ring, distance=near, least=np.iinfo(np.int64).min)
        return run

    placed = "vec_id long, vector array<long>, pivot int, ring int, distance double, least long"
    index = saved(vectors.mapInPandas(place(True), placed), "index")
    asked = saved(queries.mapInPandas(place(False), placed).drop("ring", "distance"), "queries")
    rings = index.groupBy("pivot", "ring").agg(F.min("distance").alias("near"), F.max("distance").alias("far")).toPandas()
    stored = saved(_blocks(index, ["pivot", "ring"]), "index-blocks").withColumnRenamed("rows", "stored")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(i)[row].values for i in (0, 1)]
                ids = [side.field("vec_id").to_numpy() for side in sides]
                parts = [side.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(side), -1) for side in sides]
                scores = parts[0] @ parts[1].T
                scores[ids[0][:, None] == ids[1][None, :]] = -np.inf
                if scores.shape[1] > k:
                    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
                else:
                    least = np.full(len(scores), -np.inf)
                least = np.maximum(least, sides[0].field("least").to_numpy().astype(np.float64))
                query, found = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
                yield pa.RecordBatch.from_arrays([pa.array(ids[0][query]), pa.array(ids[1][found]),
                                                  pa.array(scores[query, found].astype(np.int64))], ["query_id", "vec_id", "score"])

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = _blocks(asked, ["pivot"]).withColumnRenamed("rows", "asked").join(stored, "pivot")
    near = saved(best(own.select("asked", "stored").mapInArrow(compare, _FOUND)), "found")
    known = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))

    def open_rings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            points = _matrix(frame["vector"])
            squares = (points ** 2).sum(axis=1)
            distance = np.sqrt(np.maximum(squares[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres[:, :-1].T, 0))
            # A vector at distance x scores (squares + longest - x * x) / 2, so the bound is a distance too.
            reach = np.sqrt(np.maximum(squares + longest - 2.0 * frame["least"].to_numpy(dtype=np.float64), 0)) + 1e-6
            for pivot, ring, low, high in rings.itertuples(index=False):
                gap = np.maximum(distance[:, pivot] - high, low - distance[:, pivot])
                chosen = frame[(gap <= reach) & (frame["pivot"] != pivot)]
                yield chosen.assign(pivot=np.int32(pivot), ring=np.int32(ring))

    bounded = asked.drop("least").join(known, "vec_id", "left").select(
        "vec_id", "vector", "pivot", F.coalesce("bound", F.lit(-(1 << 62))).alias("least"))
    far = bounded.mapInPandas(open_rings, "vec_id long, vector array<long>, pivot int, ring int, least long")
    far = _blocks(far, ["pivot", "ring"]).withColumnRenamed("rows", "asked").join(stored, ["pivot", "ring"])
    every = near.select("query_id", "vec_id", "score").union(far.select("asked", "stored").mapInArrow(compare, _FOUND))
    return best(every).select("query_id", "rank", "vec_id", "score")
