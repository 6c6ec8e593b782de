"""Exact k-means over integer vectors, with heap-ordered bounds kept in tables.

A vector can only change its cluster once the centroids have moved by more than the gap between
its nearest and its second nearest centroid.  So each vector is stored with the accumulated drift
at which its gap expires, and every cluster keeps its vectors in that order: its heap.  A round
pops those whose gap has expired, which is a filter on cluster and expiry that reaches the Parquet
scan, compares only them with all centroids, and appends them as a new, ordered table.  Drift
never shrinks, so an entry that was popped stays out of date and no table is ever rewritten.

Sums and distances are whole numbers, so results do not depend on partitions or on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from skein.llm.texts import list_rows, ready, saved

LARGEST = 1 << 26
BLOCK_ROWS = 2048


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids, as 64-bit integers."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20:
        # Sums this small are exact in floating point, where products are much faster.
        products = np.rint(vectors.astype(np.float64) @ centroids.T.astype(np.float64)).astype(np.int64)
    else:
        products = vectors @ centroids.T
    return (vectors ** 2).sum(axis=1)[:, None] - 2 * products + (centroids ** 2).sum(axis=1)[None, :]


def _assigned(vectors: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Each vector with its nearest centroid and the drift at which that may change."""
    components = centroids.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                flat = batch.column(1).flatten().to_numpy()
                far = distances(flat.reshape(-1, components), centroids)
                cluster = far.argmin(axis=1)
                two = np.sqrt(np.partition(far, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.sqrt(far) + [0, np.inf]
                # A hair less than the true gap, so that no rounding can hide a tie.
                expiry = (two[:, 1] - two[:, 0]) * (1 - 1e-9) + drift[cluster] * (1 - 1e-12) - 1e-9 * (1 + two[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), list_rows(flat, np.arange(len(far) + 1) * components),
                     pa.array(cluster.astype(np.int32)), pa.array(expiry)], ["vec_id", "vector", "cluster", "expiry"])

    found = vectors.select("vec_id", "vector").mapInArrow(
        scan, "vec_id long, vector array<long>, cluster int, expiry double")
    return saved(found.sortWithinPartitions("cluster", "expiry"), "cluster-heap")


def _sums(members: DataFrame, components: int, clusters: int) -> np.ndarray:
    """Per cluster the sum of every component, and the number of vectors in the last column."""
    each = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(components)]
    out = np.zeros((clusters, components + 1), dtype=object)
    for row in members.groupBy("cluster").agg(*each, F.count("*")).collect():
        out[row[0]] = row[1:]
    return out


def _expired(drift: np.ndarray, since: np.ndarray | None = None) -> Column:
    """Entries whose gap the drift has used up, but had not yet at the drift ``since``."""
    def popped(cluster: int) -> Column:
        due = (F.col("cluster") == cluster) & (F.col("expiry") <= float(drift[cluster]))
        return due if since is None else due & (F.col("expiry") > float(since[cluster]))

    return reduce(lambda a, b: a | b, map(popped, range(len(drift))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest with the seed; the same whatever the partitioning."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    return np.array([row.vector for row in rows], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, seed: int = 1) -> DataFrame:
    """Group integer vectors by their nearest centroid after ``rounds`` updates of the centroids.

    ``vectors`` has vec_id and vector (array of long).  Each update replaces a centroid by the
    rounded-down mean of its vectors; one without vectors stays.  Ties go to the centroid with the
    smaller number.  Returns vec_id, vector, cluster, distance (squared), cluster_inertia, inertia
    and centroid.

    Vectors that are null, hold a null, have another length than ``components`` or a component of
    2^26 or more (whose distances need more than 64 bits) take no part.  Each row counts,
    repeated ids too.  With fewer vectors than ``clusters`` there are as many clusters as vectors,
    and an empty table gives an empty result.  Other columns are ignored.  An inertia
    beyond 64 bits is null.
    """
    spark = ready(vectors)
    fits = (F.size("vector") == components) & F.forall("vector", lambda x: x.between(-LARGEST + 1, LARGEST - 1))
    vectors = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(F.coalesce(fits, F.lit(False)))
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "vector", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                                  "0L as inertia", "vector as centroid").where("false")
    drifts = [np.zeros(len(centroids))]
    heaps = [_assigned(vectors, centroids, drifts[0])]
    sums = _sums(heaps[0], components, len(centroids))
    for _ in range(rounds):
        moved = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old.tolist()
                          for row, old in zip(sums, centroids)], dtype=np.int64)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1).astype(np.float64))
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(len(steps))])
        centroids, drift = moved, drifts[-1] + steps + others
        # The newest table holds live entries only; older ones lost those popped before.
        since = [drifts[-1]] * (len(heaps) - 1) + [None]
        popped = reduce(DataFrame.unionAll, [heap.where(_expired(drift, old)) for heap, old in zip(heaps, since)])
        drifts.append(drift)
        heaps.append(_assigned(popped, centroids, drift))
        sums = sums - _sums(popped, components, len(centroids)) + _sums(heaps[-1], components, len(centroids))
    live = [heap.where(~_expired(drifts[-1])) for heap in heaps[:-1]] + heaps[-1:]
    rows = [(c, centroid.tolist()) for c, centroid in enumerate(centroids)]
    final = F.broadcast(spark.createDataFrame(rows, "cluster int, centroid array<long>"))
    step = F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b))
    placed = saved(reduce(DataFrame.unionAll, live).join(final, "cluster").select(
        "vec_id", "vector", "cluster", F.aggregate(step, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance")), "clusters")
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    whole = None if None in dict(inertia).values() else sum(dict(inertia).values())
    whole = None if whole is None or whole >= 1 << 63 else whole
    per_cluster = spark.createDataFrame([(c, i, whole, rows[c][1]) for c, i in inertia],
                                        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "vector", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

