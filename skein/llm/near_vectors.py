"""Groups of near-duplicate embeddings through small-world graphs, one per shard.

Vectors of one label are spread over shards of bounded size.  Each shard links its vectors to
their nearest earlier ones, layer by layer, and every vector of the label searches every shard's
graph.  A search keeps a beam of the best vectors found.  A beam that is full of links becomes a
comparison with the whole shard, and all beams widen until an audit against a full comparison
finds the links that it should.  Equal vectors of a shard are one vector with a count.
Found pairs count only if their cosine, in double precision, reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.similar import components
from skein.llm.texts import ready, saved

SHARD_ROWS = 8192
TOP_ROWS = 256
LINKS = 16
BEAM = 32
WIDEST_BEAM = 64
AUDITED = 256
AUDIT_RECALL = 0.995
COMPARED_ROWS = 1024
PART_PAIRS = 65_536
ROUNDING = 1e-6

_SHARD = ["label", "width", "shard"]


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Graph:
    """Vectors in insertion order, each one's links to earlier and to later vectors, and the
    links as they were when the upper layers were complete."""

    vectors: np.ndarray
    links: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors found for each query among the first ``size``, best first."""
        size = len(self.vectors) if size is None else size
        top = min(size, TOP_ROWS)
        scores = queries @ self.vectors[:top].T
        found = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        scores = np.take_along_axis(scores, found, axis=1)
        if size > top:
            for layer in self.layers:
                if len(layer) < size:
                    found, scores = self._walk(queries, found, scores, layer, min(beam, LINKS))
            found, scores = self._walk(queries, found, scores, self.links[:size], beam)
        return found, scores

    def _walk(self, queries, found, scores, links, beam):
        missing = beam - found.shape[1]
        if missing > 0:
            found = np.pad(found, ((0, 0), (0, missing)), constant_values=-1)
            scores = np.pad(scores, ((0, 0), (0, missing)), constant_values=-np.inf)
        opened = found < 0
        found, scores = found.copy(), scores.copy()
        step = max(4, beam // 16)
        active = np.arange(len(queries))
        while len(active):
            ids, value, seen = found[active], scores[active], opened[active]
            chosen = np.argsort(seen, axis=1, kind="stable")[:, :step]
            fresh = ~np.take_along_axis(seen, chosen, axis=1)
            np.put_along_axis(seen, chosen, True, axis=1)
            near = np.where(fresh[:, :, None], links[np.take_along_axis(ids, chosen, axis=1)], -1).reshape(len(active), -1)
            near[near >= len(links)] = -1
            score = np.einsum("mkd,md->mk", self.vectors[near], queries[active], optimize=False)
            score[near < 0] = -np.inf
            ids, value = np.hstack([ids, near]), np.hstack([value, score])
            seen = np.hstack([seen, near < 0])
            order = np.argsort(ids * 2 + ~seen, axis=1, kind="stable")
            ids, value, seen = (np.take_along_axis(x, order, axis=1) for x in (ids, value, seen))
            again = np.zeros(ids.shape, dtype=bool)
            again[:, 1:] = ids[:, 1:] == ids[:, :-1]
            value[again], seen[again], ids[again] = -np.inf, True, -1
            order = np.argsort(-value, axis=1, kind="stable")[:, :found.shape[1]]
            found[active], scores[active], opened[active] = (np.take_along_axis(x, order, axis=1) for x in (ids, value, seen))
            active = active[~opened[active].all(axis=1)]
        return found, scores


def build(vectors: np.ndarray) -> Graph:
    """Insert the vectors in batches no larger than what is already there."""
    count = len(vectors)
    graph = Graph(vectors, np.full((count, 3 * LINKS), -1, dtype=np.int64))
    incoming = np.zeros(count, dtype=np.int64)
    begin, layer = 0, TOP_ROWS * 8
    while begin < count:
        end = min(count, begin + max(TOP_ROWS, min(begin, 1024)))
        fresh = vectors[begin:end]
        inside = fresh @ fresh.T
        inside[np.triu_indices(len(fresh))] = -np.inf
        near = np.argsort(-inside, axis=1, kind="stable")[:, :LINKS]
        value = np.take_along_axis(inside, near, axis=1)
        near = np.where(np.isfinite(value), near + begin, -1)
        if begin:
            found, scores = graph.search(fresh, BEAM, begin)
            near, value = np.hstack([near, found]), np.hstack([value, scores])
        order = np.argsort(-value, axis=1, kind="stable")[:, :LINKS]
        near = np.take_along_axis(near, order, axis=1)
        graph.links[begin:end, :near.shape[1]] = near
        source = np.repeat(np.arange(begin, end), near.shape[1])
        target = near.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        graph.links[target, LINKS + (incoming[target] + nth) % (2 * LINKS)] = source
        incoming += np.bincount(target, minlength=count)
        begin = end
        if begin >= layer:
            graph.layers.append(graph.links[:begin].copy())
            layer = begin * 8
    return graph


def _reached(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Flags of all pairs whose cosine is at least ``threshold``; close calls are summed in a fixed order."""
    scores = left @ right.T
    flags = scores >= threshold
    row, column = np.nonzero(np.abs(scores - threshold) <= ROUNDING)
    for at in range(0, len(row), PART_PAIRS):
        a, b = row[at:at + PART_PAIRS], column[at:at + PART_PAIRS]
        flags[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
    return flags


def linked(graph: Graph, queries: np.ndarray, threshold: float) -> np.ndarray:
    """Flags of the pairs (query, vector) whose cosine is at least ``threshold``.

    One byte a pair bounds the memory by the size of a shard, however many pairs link.
    """
    size = len(graph.vectors)
    reached = np.zeros(size + 1, dtype=bool)
    reached[graph.links] = True
    reached[:TOP_ROWS] = True
    lonely = np.flatnonzero(~reached[:size])

    def search(rows: np.ndarray, beam: int) -> np.ndarray:
        flags = np.zeros((len(rows), size), dtype=bool)
        for at in range(0, len(rows), COMPARED_ROWS):
            part = queries[rows[at:at + COMPARED_ROWS]]
            full = np.ones(len(part), dtype=bool)
            if beam <= min(size, WIDEST_BEAM):
                found, scores = graph.search(part, beam)
                hits = scores >= threshold - ROUNDING
                full = hits.all(axis=1)
                row, column = np.nonzero(hits)
                column = found[row, column]
                flags[at + row, column] = np.einsum("ij,ij->i", part[row], graph.vectors[column]) >= threshold
                flags[at:at + len(part), lonely] = _reached(part, graph.vectors[lonely], threshold)
            if full.any():
                flags[at + np.flatnonzero(full)] = _reached(part[full], graph.vectors, threshold)
        return flags

    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(np.int64)
    wanted = _reached(queries[sample], graph.vectors, threshold)
    beam = BEAM
    while beam <= min(size, WIDEST_BEAM) and (search(sample, beam) & wanted).sum() < AUDIT_RECALL * wanted.sum():
        beam *= 2
    return search(np.arange(len(queries)), beam)


def _smallest(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over ``links``, a symmetric square of flags."""
    label, left = ids.copy(), np.ones(len(ids), dtype=bool)
    for start in np.argsort(ids, kind="stable"):
        reached = np.array([start]) if left[start] else np.zeros(0, np.int64)
        while len(reached):
            label[reached], left[reached] = ids[start], False
            reached = np.flatnonzero(links[reached].any(axis=0) & left)
    return label


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per row: vec_id, n_links, component_id (smallest vec_id reachable by links) and kept.

    ``vectors`` has vec_id, embedding and label.  Two vectors link when their labels are equal and
    their cosine is at least ``threshold``.  Rows whose label is null, or whose embedding is null,
    empty or zero or holds a null or a number that is not finite, link with nothing.  Vectors of
    different lengths do not link.  Equal vectors link like any others.
    """
    ready(vectors)
    finite = ("label is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
              "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    usable = vectors.where(finite).select("vec_id", F.col("label").cast("string").alias("label"),
                                          F.size("embedding").alias("width"), F.col("embedding").cast("array<double>").alias("embedding"))
    shards = usable.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    spread = usable.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id", ignore_index=True)
        frame = frame.iloc[np.random.default_rng(0).permutation(len(frame))]
        ids, vectors = frame["vec_id"].to_numpy(), unit(np.stack(frame["embedding"].to_list())) + 0.0
        copy = pd.factorize(np.array([vector.tobytes() for vector in vectors], dtype=object))[0]
        graph = build(vectors[np.unique(copy, return_index=True)[1]])
        heads, copies = np.full(len(graph.vectors), ids.max()), np.bincount(copy)
        np.minimum.at(heads, copy, ids)
        links = linked(graph, graph.vectors, threshold)
        links |= links.T
        np.fill_diagonal(links, True)
        counts = np.concatenate([links[at:at + COMPARED_ROWS] @ copies.astype(np.float64) for at in range(0, len(links), COMPARED_ROWS)])
        near = _smallest(heads, links)
        first = frame.iloc[0]
        return pd.DataFrame([{
            "label": first["label"], "width": first["width"], "shard": first["shard"], "shards": first["shards"],
            "ids": ids, "head": heads[copy], "links": counts.astype(np.int64)[copy] - 1, "group": near[copy],
            "heads": heads, "copies": copies, "near": near,
            "vectors": graph.vectors.tobytes(), "graph": graph.links.tobytes(),
            "layers": [layer.tobytes() for layer in graph.layers]}])

    graphs = saved(spread.groupBy(*_SHARD).applyInPandas(
        describe, "label string, width int, shard int, shards long, ids array<long>, head array<long>, links array<long>, "
                  "group array<long>, heads array<long>, copies array<long>, near array<long>, "
                  "vectors binary, graph binary, layers array<binary>"), "graphs")
    own = graphs.select(F.explode(F.arrays_zip("ids", "head", "links", "group")).alias("row")).select(
        F.col("row.ids").alias("vec_id"), F.col("row.head").alias("head"), F.col("row.links").alias("n"), F.col("row.group").alias("near"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                read = lambda name, kind, columns: np.frombuffer(row[name], dtype=kind).reshape(-1, columns)
                graph = Graph(read("vectors", np.float64, width), read("graph", np.int64, 3 * LINKS),
                              [np.frombuffer(x, dtype=np.int64).reshape(-1, 3 * LINKS) for x in row["layers"]])
                links = linked(graph, read("asking", np.float64, width), threshold)
                ids, near, copies = (np.array(row[name]) for name in ("asking_heads", "near", "copies"))
                order = np.argsort(near, kind="stable")
                groups, begin = np.unique(near[order], return_index=True)
                for at in range(0, len(links), COMPARED_ROWS):
                    counts = np.add.reduceat(links[at:at + COMPARED_ROWS, order] * copies[order], begin, axis=1)
                    a, b = np.nonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[at + a]), pa.array(counts[a, b]), pa.array(groups[b])],
                                                     ["head", "n", "near"])

    several = graphs.where("shards > 1")
    asking = several.select("label", "width", F.col("shard").alias("other"), F.col("heads").alias("asking_heads"), F.col("vectors").alias("asking"))
    found = saved(several.drop("ids", "head", "links", "group", "heads").join(asking, ["label", "width"]).where("shard <> other")
                  .repartition(F.col("label"), F.col("shard"), F.col("other")).mapInArrow(across, "head long, n long, near long"), "links")
    joined = components(own.select(F.col("vec_id").alias("a"), F.col("near").alias("b")).union(found.select("head", "near")))
    elsewhere = found.groupBy("head").agg(F.sum("n").alias("more"))
    counted = (own.join(elsewhere, "head", "left").groupBy("vec_id")
               .agg(F.sum(F.col("n") + F.coalesce("more", F.lit(0))).alias("n_links")))
    return (vectors.select("vec_id").join(counted, "vec_id", "left").join(joined, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
