"""Pairs of similar sets among rows that share a key, and the components that links form.

Set-similarity joins first give every set a few keys such that two similar sets share at least
one.  ``close_pairs`` then looks at rows with equal keys and keeps the pairs that can still be
similar.  Each set carries a parity sketch: every element flips one bit, so two sketches differ
in at most as many bits as the sets differ in elements, and a larger distance rules a pair out.
A sketch much narrower than that number rules nothing out, so large sets have wider ones.
What remains is verified by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, IntegerType

from skein.llm.texts import binary_rows, mixed, ready, saved

BLOCK_ROWS = 8192
ALL_ROWS = 1 << 62

_PAIR = "doc long, line int, other_doc long, other_line int, distance int, closest boolean"
FILTER_BITS = 25
BUCKET_KEYS_BITS = 20
GRADE_BITS = 6
SKETCH_CELLS = 1 << 20
SKETCH_WORDS = (8, 256)


def parity_sketch(hashes: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """One sketch of ``64 * words`` bits per set; sets lie one after another in ``hashes``."""
    width = 64 * words
    bit = ((hashes >> np.uint64(17)) % np.uint64(width)).astype(np.int64)
    out = np.zeros((len(offsets) - 1, words), dtype=np.uint64)
    step = SKETCH_CELLS // width
    for low in range(0, len(out), step):
        at = offsets[low:low + step + 1]
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        odd = np.bincount(row * width + bit[at[0]:at[-1]], minlength=(len(at) - 1) * width) & 1
        out[low:low + step] = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64).reshape(-1, words)
    return out


def sized_sketches(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> pa.Array:
    """A parity sketch for every set, about eight times as wide as similar sets may differ in elements.

    Widths are powers of two within ``SKETCH_WORDS``, so that a wide sketch can be folded to a narrower one.
    """
    size = np.diff(offsets)
    differ = 2 * size * (100 - percent) // (100 + percent)
    words = np.clip(1 << np.ceil(np.log2(np.maximum(differ / 8, 1))).astype(np.int64), *SKETCH_WORDS)
    at = np.append(0, np.cumsum(words))
    out = np.empty(at[-1], dtype=np.uint64)
    for width in np.unique(words).tolist():
        rows = np.flatnonzero(words == width)
        ends = np.cumsum(size[rows])
        flat = np.repeat(offsets[rows] - (ends - size[rows]), size[rows]) + np.arange(ends[-1])
        out[at[rows][:, None] + np.arange(width)] = parity_sketch(hashes[flat], np.append(0, ends), width)
    return binary_rows(out, at)


def _folded(bits: list[bytes], words: np.ndarray, width: int) -> np.ndarray:
    """Sketches of ``words`` words each, all folded to ``width`` words."""
    out = np.empty((len(bits), width), dtype=np.uint64)
    for wide in np.unique(words):
        rows = np.flatnonzero(words == wide)
        flat = np.frombuffer(b"".join([bits[row] for row in rows]), dtype=np.uint64)
        out[rows] = np.bitwise_xor.reduce(flat.reshape(len(rows), -1, width), axis=1)
    return out


def _compare(group: np.ndarray, size: np.ndarray, position: np.ndarray, bits: np.ndarray, label: np.ndarray,
             unsettled: np.ndarray, percent: int, full_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Later row, earlier row and sketch distance of pairs in equal groups that may be similar.

    Rows of a group stand together, the earliest first.  Row i meets row i + 1, then i + 2, and
    so on, for all groups at once.  Groups of more than ``full_rows`` rows give only the closest
    earlier row of each row, which the last value says.
    """
    count = len(group)
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, count)
    rows = np.diff(ends, prepend=0)
    end, every = np.repeat(ends, rows), np.repeat(rows, rows) <= full_rows
    best = np.full(count, np.iinfo(np.int32).max, dtype=np.int64)
    partner = np.full(count, -1, dtype=np.int64)
    active = np.arange(count)
    step = 1
    while True:
        active = active[active + step < end[active]]
        if not len(active):
            break
        a, b = active, active + step
        step += 1
        small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        total = small + large
        before = np.minimum(position[a], position[b])
        after = np.minimum(size[a] - position[a], size[b] - position[b])
        fits = (100 * small >= percent * large) & (label[a] != label[b]) & unsettled[b]
        fits &= (100 + percent) * (before + after) >= percent * total
        a, b, total = a[fits], b[fits], total[fits]
        distance = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        fits = distance * (100 + percent) <= total * (100 - percent)
        a, b, distance = a[fits], b[fits], distance[fits]
        whole = every[b]
        if whole.any():
            yield b[whole], a[whole], distance[whole], False
            a, b, distance = a[~whole], b[~whole], distance[~whole]
        closer = distance < best[b]
        best[b[closer]] = distance[closer]
        partner[b[closer]] = a[closer]
    found = np.flatnonzero(partner >= 0)
    yield found, partner[found], best[found], True


def close_pairs(rows: DataFrame, percent: int, full_rows: int) -> DataFrame:
    """Pairs of rows with an equal key whose Jaccard similarity may reach ``percent`` / 100.

    ``rows``: key, doc, line (together the row's identity and its order), size (elements in the
    set), position (of the key in the set's order, 0 where it has none), bits (parity sketch; within
    a key the narrowest width counts), label and unsettled.  Rows with equal labels are not paired, and only unsettled rows look for
    earlier ones.  Keys with at most
    ``full_rows`` rows give all remaining pairs, others the closest earlier row of each row, marked
    as closest.

    Keys with more than ``BLOCK_ROWS`` rows are cut into blocks, and every two blocks meet in a
    task of their own, so no task holds a whole hot key and no pair is lost.
    """
    ready(rows)
    crowded = saved(rows.groupBy("key").count().where(F.col("count") > BLOCK_ROWS), "crowded-keys")
    if crowded.isEmpty():
        dealt = rows.withColumn("task", F.struct("key", F.lit(0).alias("x"), F.lit(0).alias("y")))
    else:
        blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS).cast("int"), F.lit(1))
        own = F.pmod(F.xxhash64("doc", "line"), F.col("blocks")).cast("int")
        dealt = (rows.join(crowded, "key", "left").withColumn("blocks", blocks).withColumn("own", own)
                 .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .withColumn("task", F.struct("key", F.least("own", "met").alias("x"), F.greatest("own", "met").alias("y"))))
    dealt = dealt.select(F.xxhash64("task").alias("task"), "doc", "line", "size", "position", "bits", "label", "unsettled")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            column = {name: table.column(name).combine_chunks() for name in table.column_names}
            numbers = {name: column[name].to_numpy(zero_copy_only=False).astype(np.int64)
                       for name in ("task", "size", "position", "label", "unsettled")}
            bits = column["bits"].to_pylist()
            words = np.fromiter((len(sketch) // 8 for sketch in bits), np.int64, len(bits))
            begin = np.flatnonzero(np.diff(numbers["task"], prepend=numbers["task"][:1] - 1))
            narrow = np.repeat(np.minimum.reduceat(words, begin), np.diff(np.append(begin, len(bits)))) if len(bits) else words
            for width in np.unique(narrow).tolist():
                rows = np.flatnonzero(narrow == width)
                task, size, position, label, unsettled = (number[rows] for number in numbers.values())
                sketches = _folded([bits[row] for row in rows], words[rows], width)
                for later, earlier, distance, closest in _compare(task, size, position, sketches, label, unsettled > 0, percent, full_rows):
                    if not len(later):
                        continue
                    later, earlier = rows[later], rows[earlier]
                    yield pa.RecordBatch.from_arrays(
                        [column["doc"].take(pa.array(later)), column["line"].take(pa.array(later)),
                         column["doc"].take(pa.array(earlier)), column["line"].take(pa.array(earlier)),
                         pa.array(distance.astype(np.int32)), pa.array(np.full(len(later), closest))],
                        ["doc", "line", "other_doc", "other_line", "distance", "closest"])

        for batch in batches:
            if not batch.num_rows:
                continue
            tasks = batch.column(0).to_numpy()
            last = int(np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1]))[-1])
            if last or (held and held[-1].column(0)[-1].as_py() != tasks[0]):
                yield from pairs(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from pairs(pa.Table.from_batches(held))

    placed = dealt.repartition("task").sortWithinPartitions("task", "doc", "line")
    return placed.mapInArrow(compare, _PAIR)


@arrow_udf(IntegerType())
def shared_elements(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of equal 64-bit hashes in each two binary lists of distinct ones."""
    sides = [x.to_pylist() for x in (left, right)]
    value = np.frombuffer(b"".join(sides[0] + sides[1]), dtype=np.uint64)
    row = np.concatenate([np.repeat(np.arange(len(side)), [len(v) // 8 for v in side]) for side in sides])
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    same = (value[1:] == value[:-1]) & (row[1:] == row[:-1])
    return pa.array(np.bincount(row[1:][same], minlength=len(left)).astype(np.int32))


def places(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Where a row stands in the filter that ``row_filter`` makes."""
    return (mixed(doc.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + line.astype(np.uint64))
            >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def row_filter(rows: DataFrame, prepare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> np.ndarray:
    """A filter of ``2 ** FILTER_BITS`` bits that lets all given rows (doc, line) through, and few others.

    Its size is fixed, so it can go to every task.  There it picks the rows to read before an exact
    join, which then need not move whole texts.  ``prepare`` makes the rows (doc, line) from other
    ones in the same Python task.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if prepare is None else prepare(batches):
            at = places(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array((at >> 6).astype(np.int32)),
                                              pa.array(np.left_shift(np.int64(1), at & 63))], ["word", "bits"])

    ready(rows)
    found = rows.mapInArrow(fill, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return words


def may_be_among(ids: DataFrame) -> Callable[[str], Column]:
    """A condition on a column that holds for all given ids and few others, and not for null.

    It has a fixed size whatever the number of ids, so the rows that it rules out need no join.
    """
    wanted = ready(ids).sparkContext.broadcast(row_filter(ids.select(F.col(ids.columns[0]).alias("doc"), F.lit(0).alias("line"))))

    @arrow_udf(BooleanType())
    def found(column: pa.Array) -> pa.Array:
        at = places(column.fill_null(0).to_numpy(zero_copy_only=False), np.int64(0))
        return pa.array((wanted.value[at >> 6] >> (at & 63) & 1) > 0)

    return lambda column: F.col(column).isNotNull() & found(column)


def _first_two(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, those that occur more than twice only twice."""
    values = np.sort(values)
    kept = np.ones(len(values), dtype=bool)
    kept[2:] = values[2:] != values[:-2]
    return values[kept]


def size_grades(size: np.ndarray, percent: int) -> np.ndarray:
    """A number below ``2 ** GRADE_BITS`` for each set size; those of similar sets differ by one at most."""
    step = np.log(1.001 * max(100 / max(percent, 1), 1.25))
    return np.minimum(np.log(np.maximum(size, 1)) / step, (1 << GRADE_BITS) - 1).astype(np.uint64)


def _repeated_keys(batches: Iterator[pa.RecordBatch], graded: bool = False) -> Iterator[pa.RecordBatch]:
    """Shortened keys that occur more than once, from rows (bucket, low halves) in order of bucket.

    Keys that end in a grade count as equal when their grades differ by one at most.
    """
    def repeated(values: np.ndarray) -> pa.RecordBatch:
        values = np.sort(values)
        again = values[1:] == values[:-1]
        if graded:
            again |= (values[1:] - values[:-1] == 1) & (values[1:] >> np.uint64(GRADE_BITS) == values[:-1] >> np.uint64(GRADE_BITS))
        values = np.unique(np.concatenate([values[1:][again], values[:-1][again]]))
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.zeros(len(values), np.int32))],
                                          ["doc", "line"])

    half = np.uint64(32)
    held = np.zeros(0, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        low = batch.column(1).to_pylist()
        bucket = np.repeat(batch.column(0).to_numpy().astype(np.uint64) << half, [len(part) // 4 for part in low])
        held = np.concatenate([held, bucket | np.frombuffer(b"".join(low), dtype=np.uint32)])
        done = int(np.searchsorted(held >> half, held[-1] >> half))
        yield repeated(held[:done])
        held = held[done:]
    yield repeated(held)


def _shortened(keys: np.ndarray, shift: np.uint64, grades: np.ndarray | None) -> np.ndarray:
    short = keys >> shift
    return short if grades is None else short >> np.uint64(GRADE_BITS) << np.uint64(GRADE_BITS) | grades


@dataclass(frozen=True)
class KeyFilter:
    """Keys that several sets have, as a filter of fixed size in every task."""

    bits: Broadcast
    shift: np.uint64

    def has(self, keys: np.ndarray, grades: np.ndarray | None = None) -> np.ndarray:
        """Which keys may be shared: all that are, and few others."""
        at = places(_shortened(keys, self.shift, grades).view(np.int64), np.int64(0))
        return (self.bits.value[at >> 6] >> (at & 63) & 1) > 0


def shared_keys(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], elements: int,
                graded: bool = False) -> KeyFilter:
    """Find the keys that occur more than once among all that ``keys_of`` gives for the rows.

    Keys travel without their rows, shortened and packed by bucket, and each array that ``keys_of``
    yields sends a key at most twice.  A fuller filter lets more keys through and never loses one.
    ``elements``, a bound on the number of keys, sets the number of buckets, so that each stays small.
    If ``graded``, ``keys_of`` gives pairs of keys and their sets' ``size_grades``, and a key is shared
    only by sets whose sizes allow them to be similar.
    """
    spark = ready(rows)
    shift = np.uint64(32 - max(12, elements.bit_length() - BUCKET_KEYS_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in keys_of(batches):
            short = _first_two(_shortened(*((found[0], shift, found[1]) if graded else (found, shift, None))))
            bucket = (short >> np.uint64(32)).astype(np.int32)
            begin = np.flatnonzero(np.diff(bucket, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[begin]), binary_rows(short.astype(np.uint32), np.append(begin, len(short)))], ["bucket", "low"])

    packed = rows.mapInArrow(pack, "bucket int, low binary").repartition("bucket").sortWithinPartitions("bucket")
    return KeyFilter(spark.sparkContext.broadcast(row_filter(packed, partial(_repeated_keys, graded=graded))), shift)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that ``links`` (a, b) names.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller neighbours are.  Links end as stars around the smallest
    node of each component after about log(n) rounds.  Each round is written to the shared
    folder.  Nulls and links of a node to itself are left out.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    edges = saved(edges, "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("low").alias("b"))
        edges = saved(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
