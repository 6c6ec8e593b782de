"""Packing of tokenized documents into sequences without padding, as a cutting-stock problem.

Documents that leave room in a sequence are counted by length, in classes of nearly equal length.
A linear program over patterns (how many documents of each class share a sequence) finds how
often to use which pattern.  It starts with one pattern per class; a knapsack over the classes,
valued by the program's dual prices, finds the next pattern that lowers the number of sequences,
until none does.  Rounded down, the patterns say where the documents of each rank go.

Longer documents have to be cut anyway, and so are the few that rounding leaves over.  Laid end to
end they form one stream, which is cut to fill what the patterns leave free, then whole sequences.
The last tokens fill sequences whose lengths are powers of two, which need no padding either.

The driver sees one count per length.  Executors tokenize, rank, cut and place the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.byte_tokens import byte_tokens
from skein.llm.texts import binary_rows, ready, saved, slices

END_ID = 0
CLASSES = 64


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` units; an item of class c takes c units and may repeat."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for units in range(1, room + 1):
        options = np.append(value[units - 1], prices[1:units + 1] + value[units - 1::-1])
        last[units] = np.argmax(options)
        value[units] = options[last[units]]
    pattern, units = np.zeros(room + 1), room
    while units > 0:
        pattern[last[units]] += last[units] > 0
        units -= max(last[units], 1)
    return float(value[room]), pattern


def pattern_counts(counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest patterns, fractions allowed, that hold ``counts[c]`` items of every class c.

    Returns the patterns as columns over the classes that occur, and how often to use each one.
    """
    classes = np.flatnonzero(counts)
    basis = np.diag((room // classes).astype(float))
    # Slightly different counts keep steps of length zero, and with them endless loops, away.
    wanted = counts[classes] + np.arange(1, len(classes) + 1) * 1e-5
    prices = np.zeros(room + 1)
    while len(classes):
        used = np.linalg.solve(basis, wanted)
        prices[classes] = np.linalg.solve(basis.T, np.ones(len(classes)))
        value, pattern = best_pattern(prices, room)
        if value <= 1 + 1e-7:
            return basis, used
        change = np.linalg.solve(basis, pattern[classes])
        steps = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        basis[:, np.argmin(steps)] = pattern[classes]
    return basis, np.zeros(0)


@dataclass
class Layout:
    """Where documents go.  Short ones are numbered by length, then rank.

    ``runs``: first document number, documents, sequence, offset.  ``holes``: first stream
    position, size, number of earlier holes, sequence, offset; a row stands for equal holes in
    consecutive sequences.
    """

    first: np.ndarray
    covered: np.ndarray
    stream_at: np.ndarray
    runs: np.ndarray
    holes: np.ndarray

    def place(self, tokens: np.ndarray, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut and place documents: owner, start, length, sequence and offset of every piece."""
        whole = rank < self.covered[size]
        at = np.where(size == 0, rank, self.stream_at[size] + (rank - self.covered[size]) * size)
        at = np.where(whole, 0, at)

        def hole(position: np.ndarray) -> np.ndarray:
            row = self.holes[np.searchsorted(self.holes[:, 0], position, side="right") - 1]
            return row[:, 2] + (position - row[:, 0]) // row[:, 1]

        begin = hole(at)
        many = np.where(whole, 1, hole(at + tokens - 1) - begin + 1)
        owner = np.repeat(np.arange(len(tokens)), many)
        number = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        row = self.holes[np.searchsorted(self.holes[:, 2], number, side="right") - 1]
        opens = row[:, 0] + (number - row[:, 2]) * row[:, 1]
        low = np.maximum(at[owner], opens)
        high = np.minimum(at[owner] + tokens[owner], opens + row[:, 1])
        start, length = low - at[owner], high - low
        sequence, offset = row[:, 3] + number - row[:, 2], row[:, 4] + low - opens
        if whole.any():
            key = (self.first[size] + rank)[whole]
            run = self.runs[np.searchsorted(self.runs[:, 0], key, side="right") - 1]
            piece = np.flatnonzero(whole[owner])
            start[piece], length[piece] = 0, tokens[whole]
            sequence[piece], offset[piece] = run[:, 2] + key - run[:, 0], run[:, 3]
        return owner, start, length, sequence, offset


def lay_out(counts: np.ndarray, stream: int, capacity: int) -> Layout:
    """Plan sequences for ``counts[length]`` short documents and a stream of ``stream`` tokens.

    Every sequence is full but the last ones, whose lengths are different powers of two.
    """
    sizes = np.arange(len(counts))
    unit = max(1, capacity // CLASSES)
    room = (len(counts) - 1) // unit
    in_class = -(-sizes // unit)
    by_class = np.bincount(in_class, weights=counts, minlength=room + 1)[:room + 1].astype(np.int64)
    patterns, used = pattern_counts(by_class, room)
    classes = np.flatnonzero(by_class)
    left, times = by_class[classes].copy(), np.zeros(len(used), dtype=np.int64)
    patterns = np.rint(patterns).astype(np.int64)
    total = stream + int((counts * sizes).sum())
    free = total // capacity
    # Whole uses first, then one more of each pattern for which documents are left.
    for extra, order in ((False, np.argsort(-used)), (True, np.argsort(-(used % 1)))):
        for p in order:
            need = patterns[:, p] > 0
            many = min(1 if extra else int(used[p] + 1e-3), free, *(left[need] // patterns[need, p]).tolist())
            times[p] += many
            left -= many * patterns[:, p]
            free -= many
    first = np.cumsum(counts) - counts
    bounds = np.append(first, counts.sum())
    next_of = {int(c): int(first[np.searchsorted(in_class, c)]) for c in classes}
    runs, holes, sequence, filled = [], [], 0, 0
    for p in np.flatnonzero(times):
        slots = []
        for c, repeats in zip(classes.tolist(), patterns[:, p].tolist()):
            for _ in range(repeats):
                slots.append(next_of[c])
                next_of[c] += int(times[p])
        slots = np.array(slots)
        inside = bounds[None, :] - slots[:, None]
        cuts = np.unique(np.append(inside[(inside > 0) & (inside < times[p])], [0, times[p]]))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            lengths = np.searchsorted(bounds, slots + low, side="right") - 1
            ends = np.cumsum(lengths)
            runs += [(slot + low, high - low, sequence, end - length)
                     for slot, end, length in zip(slots.tolist(), ends.tolist(), lengths.tolist())]
            holes.append((capacity - int(ends[-1]), high - low, sequence, int(ends[-1])))
            sequence += high - low
            filled += (high - low) * int(ends[-1])
    rest = total - filled - sum(size * many for size, many, *_ in holes)
    holes.append((capacity, rest // capacity, sequence, 0))
    sequence += rest // capacity
    for bit in range(capacity.bit_length(), -1, -1):
        if rest % capacity >> bit & 1:
            holes.append((1 << bit, 1, sequence, 0))
            sequence += 1
    table = np.array([h for h in holes if h[1]] or [(capacity, 1, 0, 0)], dtype=np.int64)
    room_in = table[:, 0] * table[:, 1]
    placed = np.column_stack([np.cumsum(room_in) - room_in, table[:, 0], np.cumsum(table[:, 1]) - table[:, 1], table[:, 2:]])
    end_of = np.zeros(len(counts), dtype=np.int64)
    for c in classes.tolist():
        end_of[in_class == c] = next_of[c]
    covered = np.clip(end_of - first, 0, counts)
    over = (counts - covered) * sizes
    return Layout(first, covered, stream + np.cumsum(over) - over,
                  np.array(sorted(runs) or [(0, 0, 0, 0)], dtype=np.int64), placed)


def pack_without_padding(documents: DataFrame, capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens that need no padding.

    Returns one row per piece: doc_id, start (tokens of the document before it), length, ids
    (little-endian unsigned 32-bit numbers), ids_crc32, doc_tokens, sequence_id and offset.  Every
    sequence holds ``capacity`` tokens, but for the last few, whose lengths are powers of two.
    Documents of up to 15/16 of the capacity stay whole, apart from the few that rounding leaves
    over.  Each row is packed, repeated ones too.  A null text counts as empty and holds only the
    end token.  Other columns are ignored, and an empty table gives an empty result.  ``tokenizer``
    is a rank file that every worker can read; by default the one that ``byte_tokens`` names.
    """
    ready(documents)
    reach = capacity - capacity // 16

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get().partitionId(), byte_tokens(tokenizer)
        seen = np.zeros(reach + 1, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, first = encoder.ids(data, offsets, END_ID)
                tokens = np.diff(first)
                size = np.where(tokens <= reach, tokens, 0)
                weight = np.where(size, 1, tokens)
                order = np.argsort(size, kind="stable")
                before = np.cumsum(weight[order]) - weight[order]
                nth = np.empty(len(order), dtype=np.int64)
                nth[order] = before - before[np.searchsorted(size[order], size[order])]
                nth += seen[size]
                seen += np.bincount(size, weights=weight, minlength=reach + 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), binary_rows(ids, first), pa.array(tokens), pa.array(size), pa.array(weight),
                     pa.array(np.full(len(size), task)), pa.array(nth)],
                    ["doc_id", "ids", "doc_tokens", "size", "weight", "task", "nth"])

    tokenized = saved(documents.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, ids binary, doc_tokens long, size long, weight long, task long, nth long"), "token-ids")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(tokenized.groupBy("size", "task").agg(F.sum("weight").alias("weight")).select(
        "size", "task", "weight", F.coalesce(F.sum("weight").over(earlier), F.lit(0)).alias("before")), "token-counts")
    totals = dict(by_task.groupBy("size").agg(F.sum("weight")).collect())
    stream = totals.pop(0, 0)
    counts = np.zeros(reach + 1, dtype=np.int64)
    counts[list(totals)] = list(totals.values())
    layout = lay_out(counts, stream, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, ids, tokens, size, rank = batch.columns
            tokens, size, rank = (column.to_numpy() for column in (tokens, size, rank))
            owner, start, length, sequence, offset = layout.place(tokens, size, rank)
            flat = np.frombuffer(b"".join(ids.to_pylist()), dtype=np.uint32)
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [doc_id.take(owner), pa.array(start), pa.array(length), binary_rows(flat, np.append(0, np.cumsum(length))),
                 pa.array(tokens).take(owner), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    # A count per task and length is small next to the ids, which would otherwise be sorted and moved.
    ranked = tokenized.join(F.broadcast(by_task.drop("weight")), ["size", "task"]).select(
        "doc_id", "ids", "doc_tokens", "size", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumn("ids_crc32", F.crc32("ids"))
