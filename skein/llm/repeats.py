"""Removal of long byte strings that occur more than once, by suffix arrays over shards.

A string of the given length is repeated only if a fixed part of it is: its anchor, the stretch of
``ANCHOR_BYTES`` with the smallest hash.  Equal strings have equal anchors, so texts are cut into
the stretches that one anchor covers, stretches whose anchor occurs once are left out, and the
others go to the shard of their anchor.  There a suffix array puts equal strings side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from skein.llm.suffixes import repeated_starts
from skein.llm.texts import list_rows, mixed, ready, saved, slices, utf8

ANCHOR_BYTES = 64
SHARD_BYTES = 4 << 20
CROWDED = 20_000

_KEPT = StructType([StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
                    StructField("spans", ArrayType(ArrayType(LongType())))])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of string starts that share an anchor: its hash, first and last start, and text.

    Starts count from the beginning of their text.  Of equally small hashes the first one counts.
    """
    starts = len(data) - length + 1
    if starts <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = np.concatenate([_window_hashes(data[i:i + SHARD_BYTES + ANCHOR_BYTES - 1]) for i in range(0, len(at), SHARD_BYTES)])
    bits = np.uint64(max(1, int(len(at)).bit_length()))
    ranked = hashes >> bits << bits | at.astype(np.uint64)
    width, reach = length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        ranked = np.minimum(ranked[:-reach], ranked[reach:])
        reach *= 2
    if reach < width:
        ranked = np.minimum(ranked[:reach - width], ranked[width - reach:])
    anchor = (ranked & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    whole = np.arange(starts) + length <= offsets[text + 1]
    begin = np.flatnonzero(whole & np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]))
    end = np.flatnonzero(whole & np.append((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[1:], True))
    owner = text[begin]
    return hashes[anchor[begin]], begin - offsets[owner], end - offsets[owner], owner


def _window_hashes(data: np.ndarray, width: int = ANCHOR_BYTES) -> np.ndarray:
    """Hashes of all windows of ``width`` bytes."""
    sums = data.astype(np.uint64) + np.uint64(1)
    reach, base = 1, 0x9E3779B97F4A7C15
    while reach < width:
        sums = sums[:-reach] * np.uint64(base) + sums[reach:]
        base = base * base % (1 << 64)
        reach *= 2
    return mixed(sums)


def _repeats(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated string starts: number of the part, first and last start in it."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(part, len(number)) for part in parts])
    distinct = list(number)
    found = repeated_starts(distinct, length)
    sizes = np.array([len(part) + 1 for part in distinct])
    begin = np.cumsum(sizes) - sizes
    for copied in np.flatnonzero(np.bincount(which) > 1):
        found[begin[copied]:begin[copied] + sizes[copied] - length] = True
    edges = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    owner = np.searchsorted(begin, first, side="right") - 1
    order = np.argsort(which, kind="stable")
    low, high = (np.searchsorted(which[order], owner, side=side) for side in ("left", "right"))
    many = high - low
    run = np.repeat(np.arange(len(first)), many)
    part = order[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
    return part, (first - begin[owner])[run], (last - begin[owner])[run]


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Per document with repeated strings: doc_id and spans, the byte ranges that they cover.

    A span (from, to) covers strings of ``length`` bytes that start anywhere else too, in this or
    another document.  Spans may overlap.  See ``remove_repeats`` for odd rows.

    Anchors that occur more than ``CROWDED`` times are not gathered in one shard.  Their strings
    are hashed instead, to 128 bits, and counted wherever they are.
    """
    ready(documents)
    docs = documents.select("doc_id", "text").where("doc_id is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, first, last, owner = anchors(data, offsets, length)
                at = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), list_rows(hashes.view(np.int64), at), list_rows(first.astype(np.int32), at),
                     list_rows(last.astype(np.int32), at)], ["doc", "keys", "firsts", "lasts"])

    found = saved(docs.mapInArrow(find, "doc long, keys array<long>, firsts array<int>, lasts array<int>"), "anchors")
    counts = found.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1")
    stretches = found.select("doc", F.explode(F.arrays_zip("keys", "firsts", "lasts")).alias("at")).select(
        "doc", F.col("at.keys").alias("key"), F.col("at.firsts").alias("first"), F.col("at.lasts").alias("last"))
    shared = stretches.join(counts, "key").groupBy("doc").agg(
        F.collect_list(F.struct("key", "first", "last", (F.col("count") > CROWDED).alias("crowded"))).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                column = rows.column(2)
                owner = np.repeat(np.arange(rows.num_rows), np.diff(column.offsets.to_numpy()))
                flat = column.flatten()
                first, last = (flat.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
                raw = memoryview(np.ascontiguousarray(data))
                begin, end = offsets[owner] + first, offsets[owner] + last + length
                for at in range(0, len(owner), 8192):
                    part = slice(at, at + 8192)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(owner[part])), flat.field("key")[part], flat.field("first")[part],
                         flat.field("crowded")[part], pa.array([bytes(raw[a:b]) for a, b in zip(begin[part], end[part])], pa.binary())],
                        ["doc", "key", "first", "crowded", "bytes"])

    cuts = docs.join(shared, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "stretches").mapInArrow(
        cut, "doc long, key long, first int, crowded boolean, bytes binary")
    cuts = saved(cuts, "stretches")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def spans() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            part, first, last = _repeats(table.column("bytes").to_pylist(), length)
            begin = table.column("first").to_numpy().astype(np.int64)[part]
            return pa.RecordBatch.from_arrays([table.column("doc").combine_chunks().take(pa.array(part)), pa.array(begin + first),
                                               pa.array(begin + last + length)], ["doc", "from", "to"])

        for batch in batches:
            keys = batch.column(1).to_numpy()
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            weight = np.cumsum([len(x) for x in batch.column(3).to_pylist()])
            begin = 0
            if held and len(keys) and held[-1].column(1)[-1].as_py() != keys[0] and size >= SHARD_BYTES:
                yield spans()
                held, size = [], 0
            for end in ends[:-1]:
                if size + weight[end - 1] - (weight[begin - 1] if begin else 0) >= SHARD_BYTES:
                    held.append(batch.slice(begin, end - begin))
                    yield spans()
                    held, size, begin = [], 0, end
            if len(keys):
                held.append(batch.slice(begin))
                size += int(weight[-1] - (weight[begin - 1] if begin else 0))
        if held:
            yield spans()

    span = "doc long, from long, to long"
    sharded = cuts.where("not crowded").select("doc", "key", "first", "bytes").repartition("key").sortWithinPartitions("key")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(2).cast(pa.large_binary()).view(pa.large_string()))
            many = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(many)), many)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            begin = offsets[owner] + nth
            one = _string_hashes(data, begin, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(batch.column(1).to_numpy()[owner] + nth),
                 pa.array(one[0].view(np.int64)), pa.array(one[1].view(np.int64))], ["doc", "from", "a", "b"])

    every = cuts.where("crowded").select("doc", "first", "bytes").mapInArrow(strings, "doc long, from long, a long, b long")
    often = every.groupBy("a", "b").count().where("count > 1").select("a", "b")
    crowded = every.join(often, ["a", "b"]).select("doc", "from", (F.col("from") + length).alias("to"))
    spans = sharded.mapInArrow(compare, span).union(crowded)
    return spans.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def _string_hashes(data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the strings of ``length`` bytes that begin at each place."""
    out = []
    for seed in (1, 2):
        half = 1 << (length - 1).bit_length() - 1
        hashes = _window_hashes(data ^ np.uint8(seed * 37), half)
        out.append(mixed(hashes[begin] * np.uint64(2 * seed + 1) + hashes[begin + length - half]))
    return out[0], out[1]


@arrow_udf(_KEPT)
def _remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside all spans, the number of bytes before, and the spans, merged."""
    data, offsets = utf8(texts)
    kept, merged = [], []
    for row, found in enumerate(spans):
        part = data[offsets[row]:offsets[row + 1]]
        if not found.is_valid:
            kept.append(part.tobytes())
            merged.append([])
            continue
        change = np.zeros(len(part) + 1, dtype=np.int64)
        np.add.at(change, found.values.field("from").to_numpy(), 1)
        np.add.at(change, found.values.field("to").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
        kept.append(part[~gone].tobytes())
        merged.append(edges.reshape(-1, 2).tolist())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                                       pa.array(merged, pa.list_(pa.list_(pa.int64())))], ["kept", "n_bytes", "spans"])


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Every document as doc_id, n_bytes, kept (its remaining UTF-8 bytes) and spans (ranges removed).

    Each byte goes that a string of ``length`` bytes covers which starts anywhere else too, also
    in the same document or overlapping.  Strings are judged on the input.  Cuts follow bytes, so
    ``kept`` may end inside a character.  A null text counts as empty.  Rows are told apart by
    doc_id and text, so rows with a null or repeated doc_id are judged like all others.  Other
    columns are ignored.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    spans = repeated_spans(keyed.select(F.col("_key").alias("doc_id"), "text"), length)
    found = keyed.join(spans.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans")), F.col("_key") == F.col("_doc"), "left")
    return found.select("doc_id", _remaining("text", "_spans").alias("left")).select("doc_id", "left.n_bytes", "left.kept", "left.spans")
