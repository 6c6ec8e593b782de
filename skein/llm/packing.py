"""Packing of tokenized documents into fixed-length training sequences by bulk best fit.

Documents and gaps are ordered by size.  A size is a whole number of tokens below the sequence
length, so equal documents, and equal gaps, form runs, and there are never more runs than sizes.
One superstep takes all documents of the next smaller size and sweeps over the runs of gaps from
the tightest that fits: the documents' ranks decide who gets which gap, the gaps shrink, and the
next size follows.  Executors tokenize, rank and place the documents; the driver only holds the
runs, whose number does not depend on the amount of data.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.byte_tokens import KnownPieces, in_a_row
from skein.llm.texts import binary_rows, held_for_stage, ready, saved, slices, word_bounds

END_ID = 1
_BLANK, _WIDE, _OTHER, _APOSTROPHE, _DIGIT, _LETTER = -1, 0, 1, 2, 3, 4
_KINDS = np.full(256, _OTHER, dtype=np.int8)
_KINDS[128:] = _WIDE
_KINDS[[9, 10, 11, 12, 13, 32]] = _BLANK
_KINDS[ord("'")] = _APOSTROPHE
_KINDS[ord("0"):ord("9") + 1] = _DIGIT
_KINDS[ord("A"):ord("Z") + 1] = _KINDS[ord("a"):ord("z") + 1] = _LETTER


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of the parts of words that the vocabulary encodes on their own, in order.

    It splits at white space, around every digit and where letters begin or end, but an apostrophe
    can belong to the letters after it.  Only ASCII neighbours are cut apart here, as other ones can
    join, and words that may hold the name of a special token stay whole.
    """
    starts, ends, _ = word_bounds(data, offsets)
    kind = _KINDS[data]
    left, right = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (left > 0) & (right > 0) & ((left != right) | (left == _DIGIT)) & ~((left == _APOSTROPHE) & (right != _DIGIT))
    cut[1:-1] &= ~((left == _OTHER) & (right == _APOSTROPHE))
    names = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for word in np.unique(np.searchsorted(starts, names, side="right") - 1):
        cut[starts[word]:ends[word]] = False
    cut[starts] = True
    begin = np.flatnonzero(cut[:-1] & (kind != _BLANK))
    word = np.searchsorted(starts, begin, side="right") - 1
    return begin, np.minimum(np.append(begin[1:], len(data)), ends[word])


@held_for_stage
def _tokenizer(path: str | None) -> KnownPieces:
    """The encoder of a vocabulary file.

    Parts of ASCII letters are merged all in one call.  In this vocabulary ``</w>`` ends the last token
    of a part; a space stands for it there, so the tokens that end with one show where parts end.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ranks = {token.replace("</w>", " ").encode(): number for token, number in model.get_vocab().items()
             if re.fullmatch("[a-z]+(</w>)?", token)}
    merge = Encoding("letters", pat_str="[a-z]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    closing = np.zeros(model.get_vocab_size(), dtype=bool)
    closing[[number for token, number in ranks.items() if token.endswith(b" ")]] = True

    def encode(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((part.isascii() and part.isalpha() for part in parts), bool, len(parts))
        merged = np.array(merge("".join(f"{part} " for part, fits in zip(parts, plain) if fits).lower()), dtype=np.uint32)
        other, other_size = in_a_row([x.ids for x in model.encode_batch(
            [part for part, fits in zip(parts, plain) if not fits], add_special_tokens=False)])
        size = np.empty(len(parts), dtype=np.int64)
        size[plain] = np.diff(np.flatnonzero(closing[merged]), prepend=-1)
        size[~plain] = other_size
        ids, owner = np.empty(size.sum(), dtype=np.uint32), np.repeat(plain, size)
        ids[owner], ids[~owner] = merged, other
        return ids, size

    return KnownPieces(encode, word_pieces)


def token_ids(data: np.ndarray, offsets: np.ndarray, tokenizer: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each with ``END_ID`` after it, and where each text's ids begin.

    Each different part of a word is encoded once per worker and its ids are copied.
    """
    return _tokenizer(tokenizer).ids(data, offsets, END_ID)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[size]`` documents of each size, as runs over the documents' ranks.

    A run (size, rank, documents, stack, sequence, offset) puts the document of rank r at
    sequence + (r - rank) // stack, at offset + (r - rank) % stack * size.  Sequences count from 0.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    opened = 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((sequence, many))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(order, size)
            if at < len(order):
                gap = order[at]
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    order.pop(at)
            else:
                gap, sequence, many = capacity, opened, -(-left // (capacity // size))
                opened += many
            stack = gap // size
            full = min(many, left // stack)
            if full:
                runs.append((size, rank, full * stack, stack, sequence, capacity - gap))
                leave(gap - stack * size, sequence, full)
                rank, left = rank + full * stack, left - full * stack
            if left and full < many:
                runs.append((size, rank, left, left, sequence + full, capacity - gap))
                leave(gap - left * size, sequence + full, 1)
                full, left = full + 1, 0
            leave(gap, sequence + full, many - full)
    return runs


def pack_documents(documents: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit needs.

    Returns one row per piece: doc_id, piece, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit numbers), ids_crc32, sequence_id and offset.  Only
    documents of more than ``capacity`` tokens are cut.  A null text counts as empty and holds
    only the end token.  Each row is packed, repeated ones too; other columns are ignored, and an
    empty table gives an empty result.  ``tokenizer`` is a vocabulary file that every worker can
    read; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    spark = ready(documents)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, first = token_ids(data, offsets, tokenizer)
                total = np.diff(first)
                many = -(-total // capacity)
                owner = np.repeat(np.arange(rows.num_rows), many)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                length = np.minimum(total[owner] - piece * capacity, capacity)
                order = np.argsort(length, kind="stable")
                before = np.arange(len(order)) - np.searchsorted(length[order], length[order])
                nth = np.empty(len(order), dtype=np.int64)
                nth[order] = before
                nth += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                     pa.array(length), binary_rows(ids, np.append(0, np.cumsum(length))),
                     pa.array(np.full(len(owner), task)), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    pieces = saved(documents.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary, task long, nth long")
        .withColumn("ids_crc32", F.crc32("ids")), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(by_task.select("length", "task", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "sizes")
    counts = {size: many for size, many in by_task.groupBy("length").agg(F.sum("count")).collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, capacity),
                                 "size long, rank long, documents long, stack long, sequence long, gap_at long")
    # A count per task and length is small next to the ids, which would otherwise be sorted and moved.
    ranked = pieces.join(F.broadcast(by_task.drop("count")), ["length", "task"]).withColumn("place", F.col("before") + F.col("nth"))
    fits = (F.col("length") == F.col("size")) & (F.col("place") >= F.col("rank")) & (F.col("place") < F.col("rank") + F.col("documents"))
    nth = F.col("place") - F.col("rank")
    return ranked.join(F.broadcast(runs), fits).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("stack"))).alias("sequence_id"),
        (F.col("gap_at") + nth % F.col("stack") * F.col("length")).alias("offset"))
