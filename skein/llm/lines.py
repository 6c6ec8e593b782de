"""Removal of repeated lines by an exact set-similarity join on their words.

A line is its set of words, ASCII letters in lower case.  The words of every line are put in one
global order, the rarest first.  Two lines that are similar enough then share two words among
their first ones that stand next to each other in both, so only lines with an equal pair of rare
words are compared.  Very short lines are compared when they share one rare word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from skein.llm.similar import (
    ALL_ROWS,
    close_pairs,
    may_be_among,
    parity_sketch,
    places,
    row_filter,
    shared_elements,
    shared_keys,
    size_grades,
)
from skein.llm.texts import binary_rows, list_rows, mixed, ready, saved, slices, span_hashes, word_bounds

RARITY_BITS = 20
FULL_ROWS = 32
_LINE = ["doc", "line"]


def _line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all lines of all texts, and the number of each text's first line."""
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets, side="right")
    first[1:] = np.arange(1, len(offsets)) + np.searchsorted(breaks, offsets[1:], side="right")
    first[0] = 0
    return np.append(lines, len(data)), first


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts: 2 ** ``RARITY_BITS`` counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch):
                starts, ends, _ = word_bounds(data, offsets)
                total += np.bincount(_bucket(span_hashes(data, starts, ends, lower=True)), minlength=len(total))
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["bucket", "n"])

    counts = (documents.select("text").mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    rarity = np.zeros(1 << RARITY_BITS, dtype=np.int64)
    rarity[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return rarity


def line_sets(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word hashes of every line, the rarest first, and where each line's begin."""
    starts, ends, first = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, ends, lower=True)
    line = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((hashes, rarity[_bucket(hashes)], line))
    hashes, line = hashes[order], line[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line = hashes[new], line[new]
    return hashes, np.searchsorted(line, np.arange(len(offsets)))


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a line's rarest words ``prefix_keys`` needs.

    Let two lines differ in d words, m of the first line's among them.  Walking through both in order,
    common words that never touch are at most one more than the differences passed, so the first two
    that touch end at word m + d + 2 or before.  At a similarity of t of at least one half, m + d is
    at most 2 (1 - t) times the line's size.
    """
    return size if percent < 50 else np.minimum(size, 2 * (100 - percent) * size // 100 + 2)


def prefix_keys(words: np.ndarray, at: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys such that two lines of that similarity share one, with each key's line and position.

    ``words`` holds the first ``prefix_length`` words of every line, beginning at ``at``, and ``size``
    the number of words in the whole line.  Lines so short that their common words may never touch
    also have single words as keys.
    """
    line = np.repeat(np.arange(len(size)), np.diff(at))
    position = np.arange(len(words)) - at[line]
    pair = np.flatnonzero(line[1:] == line[:-1])
    short = (2 * percent - 100) * size < 2 * (100 + percent)
    alone = np.flatnonzero(short[line] & (position <= size[line] - -(-size[line] * percent // 100)))
    keys = np.concatenate([mixed(words[pair] * np.uint64(0x9E3779B97F4A7C15) + words[pair + 1]), words[alone]])
    chosen = np.concatenate([pair, alone])
    return keys, line[chosen], position[chosen]


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The lines (doc, line) of those pairs whose Jaccard similarity is high enough."""
    named = saved(pairs.select(*_LINE).union(pairs.select("other_doc", "other_line")).distinct(), "named-lines")
    wanted = ready(docs).sparkContext.broadcast(row_filter(named))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unordered = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                lines, first = _line_offsets(data, offsets)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
                number = np.arange(len(owner)) - first[owner]
                at = places(rows.column(0).to_numpy()[owner], number)
                chosen = np.flatnonzero(wanted.value[at >> 6] >> (at & 63) & 1)
                size = np.diff(lines)[chosen]
                ends = np.cumsum(size)
                flat = np.repeat(lines[chosen] - (ends - size), size) + np.arange(size.sum())
                hashes, begin = line_sets(data[flat], np.append(0, ends), unordered)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner[chosen])), pa.array(number[chosen].astype(np.int32)),
                     binary_rows(hashes, begin), pa.array(np.diff(begin))], ["doc", "line", "words", "size"])

    read = docs.mapInArrow(sets, "doc long, line int, words binary, size long")
    words = saved(read.join(named, _LINE, "left_semi").dropDuplicates(_LINE), "line-words")
    other = words.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"),
                         F.col("words").alias("other_words"), F.col("size").alias("other_size"))
    shared = shared_elements("words", "other_words").alias("shared")
    return (pairs.join(words, _LINE).join(other, ["other_doc", "other_line"])
            .select(*_LINE, (F.col("size") + F.col("other_size")).alias("total"), shared)
            .where(f"100 * shared >= {percent} * (total - shared)").select(*_LINE).distinct())


def _shared_postings(described: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The leading lines (doc, line) with their keys, nearly only those that two lines of similar size have."""
    spark = ready(described)
    chosen = spark.sparkContext.broadcast(row_filter(leaders))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            at = places(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            batch = batch.filter(pa.array((chosen.value[at >> 6] >> (at & 63) & 1) > 0))
            words = batch.column(4).to_pylist()
            begin = np.cumsum([0, *(len(part) // 4 for part in words)])
            size = batch.column(2).to_numpy()
            found, line, position = prefix_keys(mixed(np.frombuffer(b"".join(words), np.uint32)), begin, size, percent)
            yield batch, found, size_grades(size, percent)[line], line, position

    lines = described.select(*_LINE, F.col("size").cast("long"), "bits", "words")
    elements = described.agg(F.sum("size")).first()[0] or 0
    shared = shared_keys(lines, lambda batches: (found[1:3] for found in keys(batches)), elements, graded=True)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, grades, line, position in keys(batches):
            fits = np.flatnonzero(shared.has(found, grades))
            fits = fits[np.argsort(line[fits], kind="stable")]
            owner, begin = np.unique(line[fits], return_index=True)
            begin = np.append(begin, len(fits))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc", "line", "size", "bits"]).take(pa.array(owner)).columns,
                 list_rows(position[fits].astype(np.int32), begin), list_rows(found[fits].view(np.int64), begin)],
                ["doc", "line", "size", "bits", "positions", "keys"])

    posted = lines.mapInArrow(post, "doc long, line int, size long, bits binary, positions array<int>, keys array<long>")
    return posted.join(leaders, _LINE, "left_semi").distinct()


def _by_key(lines: DataFrame) -> DataFrame:
    """One row per key of the lines."""
    each = lines.select(*_LINE, "size", "bits", F.explode(F.arrays_zip("positions", "keys")).alias("at"))
    return each.select(*_LINE, "size", "bits", F.col("at.positions").alias("position"), F.col("at.keys").alias("key"),
                       F.xxhash64(*_LINE).alias("label"))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per document that repeats something: doc_id and the numbers of its lines to remove.

    A line goes when any earlier line, by doc_id and then by its number, has a word set of
    Jaccard similarity ``percent`` / 100 or more.  Blank lines stay.  Null texts have one blank
    line.  Rows with a null doc_id take no part; rows that repeat a doc_id share their line
    numbers.  Lines are numbered from 0.
    """
    spark = ready(documents)
    docs = documents.select("doc_id", "text").where("doc_id is not null")
    rarity = spark.sparkContext.broadcast(word_rarity(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                lines, first = _line_offsets(data, offsets)
                hashes, at = line_sets(data, lines, rarity.value)
                size = np.diff(at)
                sums = np.zeros((2, len(hashes) + 1), dtype=np.uint64)
                np.cumsum(hashes, out=sums[0, 1:])
                np.cumsum(mixed(hashes), out=sums[1, 1:])
                whole = (sums[:, at[1:]] - sums[:, at[:-1]]).view(np.int64)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
                leading = prefix_length(size, percent)
                ends = np.cumsum(leading)
                flat = np.repeat(at[:-1] - (ends - leading), leading) + np.arange(leading.sum())
                table = pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), pa.array((np.arange(len(size)) - first[owner]).astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(whole[0]), pa.array(whole[1]),
                     binary_rows(parity_sketch(hashes, at, 1).reshape(-1), np.arange(len(size) + 1)),
                     binary_rows(hashes[flat].astype(np.uint32), np.append(0, ends))],
                    ["doc", "line", "size", "set_a", "set_b", "bits", "words"])
                yield table.filter(pa.array(size > 0))

    described = saved(docs.mapInArrow(
        describe, "doc long, line int, size int, set_a long, set_b long, bits binary, words binary"), "lines")
    same = ["size", "set_a", "set_b"]
    first = described.groupBy(*same).agg(F.min(F.struct(*_LINE)).alias("first"))
    first = saved(first.select(*same, "first.doc", "first.line"), "first-lines")
    copies = described.select(*_LINE, *same).join(first, [*_LINE, *same], "left_anti").select(*_LINE)

    keyed = saved(_shared_postings(described, first.select(*_LINE).distinct(), percent), "postings")
    rows = _by_key(keyed)
    pairs = saved(close_pairs(rows.withColumn("unsettled", F.lit(True)), percent, FULL_ROWS)
                  .groupBy(*_LINE, "other_doc", "other_line").agg(F.max("closest").alias("closest")), "pairs")
    similar = saved(_verified(pairs, docs, percent), "similar-lines")
    unsure = saved(pairs.where("closest").select(*_LINE).distinct().join(similar, _LINE, "left_anti"), "unsure-lines")
    if not unsure.isEmpty():
        keys = saved(_by_key(keyed.join(unsure, _LINE, "left_semi")).select("key").distinct(), "unsure-keys")
        # Most rows have other keys and need not be moved for the exact join.
        marked = (rows.where(may_be_among(keys)("key")).join(keys, "key", "left_semi")
                  .join(unsure.withColumn("unsettled", F.lit(True)), _LINE, "left"))
        others = close_pairs(marked.withColumn("unsettled", F.coalesce("unsettled", F.lit(False))), percent, ALL_ROWS)
        others = saved(others.select(*_LINE, "other_doc", "other_line").distinct()
                       .join(pairs, [*_LINE, "other_doc", "other_line"], "left_anti"), "pairs")
        similar = similar.union(_verified(others, docs, percent))
    return (copies.union(similar).groupBy(F.col("doc").alias("doc_id"))
            .agg(F.array_sort(F.collect_set("line")).alias("lines")))


@arrow_udf(StringType())
def _without(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers."""
    out = []
    for text, gone in zip(texts, lines):
        if not gone.is_valid or not text.is_valid:
            out.append(text.as_py())
            continue
        numbers = set(gone.as_py())
        out.append("\n".join(line for number, line in enumerate(text.as_py().split("\n")) if number not in numbers))
    return pa.array(out, pa.string())


def remove_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """All documents, with every column, their texts without the lines that repeat an earlier one.

    Two columns are added or replaced: n_lines and n_removed.  A null text stays null.  See
    ``repeated_lines`` for what counts as repeated.
    """
    gone = saved(repeated_lines(documents, percent), "repeated-lines").select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    found = documents.join(gone, F.col("doc_id") == F.col("_doc"), "left")
    return (found.withColumn("n_lines", F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)))
            .withColumn("n_removed", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("text", _without("text", "_lines")).drop("_doc", "_lines"))
