"""Near-duplicate documents by an exact Jaccard join on word n-grams, partitioned vertically.

All n-grams have one global order, that of their hashes.  Cutting that order at fixed places cuts
each document's set into fragments.  Two documents that are similar enough differ in at most
d n-grams, so with d + 2 fragments at least two fragments agree entirely: documents with an
equal fragment are the candidates, and none is missed.  For the candidates the overlap of each
fragment is counted by itself and the counts are summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.similar import ALL_ROWS, close_pairs, components, places, row_filter, shared_elements, shared_keys, sized_sketches
from skein.llm.texts import binary_rows, mixed, ready, saved, slices, span_hashes, word_bounds

COUNTED_FRAGMENTS = 16


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word n-grams in ascending order, and where each text's begin.

    ASCII letters count as lower case.  A text of fewer words has its whole sequence as its only
    n-gram; one without words has none.
    """
    starts, ends, first = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, ends, lower=True)
    counts = np.diff(first)
    joined = hashes.copy()
    length = np.minimum(np.repeat(counts, counts), words)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))
    for step in range(1, words):
        longer = np.flatnonzero((length > step) & (left > step))
        joined[longer] = joined[longer] * np.uint64(0x9E3779B97F4A7C15) + hashes[longer + step]
    joined = mixed(joined + length.astype(np.uint64))[left >= length]
    kept = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), kept)
    order = np.argsort(joined, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    joined, text = joined[order], text[order]
    new = np.ones(len(joined), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (text[1:] != text[:-1])
    joined, text = joined[new], text[new]
    return joined, np.searchsorted(text, np.arange(len(counts) + 1))


def _levels(percent: int, largest: int) -> np.ndarray:
    """Where size classes begin; similar sets are in one class or in two neighbouring ones.

    The bounds go on until the class after that of the ``largest`` set ends, and the same classes
    begin at the same sizes whatever the largest set is.
    """
    bounds = [1]
    while len(bounds) < 3 or bounds[-2] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def fragment_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set such that two sets of at least that similarity share a key.

    A set has the keys of its own size class, and those of the next one if a similar set can be
    there.  A key is the hash of one fragment's elements.  Empty fragments have no key; only sets
    with two or more of them could then miss each other, and these also get the keys of a prefix
    filter: their first elements in the global order.
    """
    sizes = np.diff(offsets)
    levels = _levels(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(levels, sizes, side="right") - 1
    element = mixed(hashes ^ np.uint64(0x5851F42D4C957F2D))
    keys, owners = [], []
    for ahead in (0, 1):
        level = own + ahead
        takes = sizes > 0 if not ahead else (sizes > 0) & (100 * sizes >= percent * levels[np.minimum(level, len(levels) - 1)])
        chosen = np.flatnonzero(takes)
        if not len(chosen):
            continue
        differ = 2 * (levels[level[chosen] + 1] - 1) * (100 - percent) // (100 + percent)
        fragments = differ + 2
        size = sizes[chosen]
        flat = np.repeat(offsets[chosen] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
        row = np.repeat(np.arange(len(chosen)), size)
        part = ((hashes[flat] >> np.uint64(32)) * fragments[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])))
        sums = np.add.reduceat(element[flat], begin)
        where = (level[chosen][row[begin]] << 32 | part[begin]).astype(np.uint64)
        keys.append(mixed(sums + mixed(where)))
        owners.append(chosen[row[begin]])
        sparse = np.flatnonzero(fragments - np.bincount(row[begin], minlength=len(chosen)) >= 2)
        for index in sparse:
            at = offsets[chosen[index]]
            prefix = hashes[at:at + size[index] - -(-size[index] * percent // 100) + 1]
            keys.append(mixed(prefix + np.uint64(level[chosen[index]])))
            owners.append(np.full(len(prefix), chosen[index]))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))


def _among(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows whose document, in the first column, a filter of ``row_filter`` lets through."""
    at = places(batch.column(0).to_numpy(), np.int64(0))
    return batch.filter(pa.array((wanted[at >> 6] >> (at & 63) & 1) > 0))


def shared_postings(docs: DataFrame, leaders: DataFrame, words: int, percent: int, elements: int) -> DataFrame:
    """Rows (doc, key) of the leaders' fragment keys, nearly all of which another leader has too.

    Most keys belong to one document only.  ``shared_keys`` finds the others, and a second pass over
    the texts gives only those.  ``elements`` is the size of all sets.
    """
    spark = ready(docs)
    chosen = spark.sparkContext.broadcast(row_filter(leaders.select("doc", F.lit(0).alias("line"))))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, data, offsets in slices(_among(batch, chosen.value)):
                yield rows.column(0), *fragment_keys(*shingles(data, offsets, words), percent)

    docs = docs.where("doc_id is not null")
    shared = shared_keys(docs, lambda batches: (found for _, found, _ in keys(batches)), elements)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, found, first in keys(batches):
            fits = np.flatnonzero(shared.has(found))
            owner = np.repeat(np.arange(len(doc)), np.diff(first))
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(owner[fits])), pa.array(found[fits].view(np.int64))], ["doc", "key"])

    return docs.mapInArrow(post, "doc long, key long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough, by partial overlaps summed over fragments.

    A filter of fixed size picks the documents to read, so no texts move; the joins are exact.
    """
    named = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    wanted = ready(docs).sparkContext.broadcast(row_filter(named.withColumn("line", F.lit(0))))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(_among(batch, wanted.value)):
                hashes, first = shingles(data, offsets, words)
                row = np.repeat(np.arange(rows.num_rows), np.diff(first))
                cell = row * COUNTED_FRAGMENTS + (hashes >> np.uint64(60)).astype(np.int64)
                cells = np.arange(rows.num_rows * COUNTED_FRAGMENTS)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(cells // COUNTED_FRAGMENTS)),
                     pa.array((cells % COUNTED_FRAGMENTS).astype(np.int32)),
                     binary_rows(hashes, np.searchsorted(cell, np.append(cells, len(cells)))),
                     pa.array(np.diff(first)[cells // COUNTED_FRAGMENTS])], ["doc", "fragment", "hashes", "size"])

    fragments = saved(docs.where("doc_id is not null").mapInArrow(
        parts, "doc long, fragment int, hashes binary, size long"), "fragments")
    left = fragments.select(F.col("doc").alias("a"), "fragment", F.col("hashes").alias("of_a"), F.col("size").alias("size_a"))
    right = fragments.select(F.col("doc").alias("b"), "fragment", F.col("hashes").alias("of_b"), F.col("size").alias("size_b"))
    counted = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "size_a", "size_b", shared_elements("of_a", "of_b").alias("shared"))
               .groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared")))
    return counted.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when the Jaccard similarity of their sets of ``words``-word n-grams is at
    least ``percent`` / 100.  Null, empty and blank texts have an empty set and link with nothing.
    Rows that repeat a doc_id count as one document of the first such row by text.  Other
    columns are ignored; an empty table gives an empty result.

    Equal sets are joined by their hash at once, and one document stands for them from there on.
    Each of these is verified against its closest earlier candidate.  Candidates that are still
    in different components after that are all verified, so no link that could join two
    components is lost, while a large group of copies never expands into all its pairs.
    """
    ready(documents)
    docs = documents.select("doc_id", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, first = shingles(data, offsets, words)
                sums = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
                np.cumsum(hashes, out=sums[0, 1:])
                np.cumsum(mixed(hashes), out=sums[1, 1:])
                whole = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(first)), pa.array(whole[0]), pa.array(whole[1]),
                     sized_sketches(hashes, first, percent)],
                    ["doc", "size", "set_a", "set_b", "bits"])

    described = saved(docs.mapInArrow(sets, "doc long, size long, set_a long, set_b long, bits binary"), "sets")
    same = ["size", "set_a", "set_b"]
    first = described.where("size > 0").groupBy(*same).agg(F.min("doc").alias("leader"))
    members = saved(described.select("doc", *same).join(first, same, "left")
                    .groupBy("doc").agg(F.min("size").alias("size"), F.min(F.coalesce("leader", "doc")).alias("leader")), "members")
    leaders = members.where("doc = leader and size > 0").select("doc")
    elements = described.agg(F.sum("size")).first()[0] or 0
    postings = saved(shared_postings(docs, leaders, words, percent, elements).join(leaders, "doc", "left_semi").distinct(), "postings")
    rows = postings.join(described.select("doc", "size", "bits").dropDuplicates(["doc"]), "doc").select(
        "key", "doc", F.lit(0).alias("line"), "size", F.lit(0).alias("position"), "bits", F.lit(True).alias("unsettled"))
    closest = (close_pairs(rows.withColumn("label", F.col("doc")), percent, full_rows=0)
               .groupBy("doc").agg(F.min(F.struct("distance", "other_doc")).alias("best"))
               .select(F.col("doc").alias("a"), F.col("best.other_doc").alias("b")))
    links = saved(_verified(saved(closest, "pairs"), docs, words, percent), "links")
    joined = components(links)
    labelled = rows.join(joined, F.col("doc") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc"))
    apart = close_pairs(labelled.drop("node", "component"), percent, full_rows=ALL_ROWS)
    apart = saved(apart.select(F.col("doc").alias("a"), F.col("other_doc").alias("b")).distinct(), "pairs")
    if not apart.isEmpty():
        joined = components(links.union(_verified(apart, docs, words, percent)))
    return (members.join(joined, F.col("leader") == F.col("node"), "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "leader").alias("component_id")))
