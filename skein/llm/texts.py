"""Texts as flat byte arrays: words and hashes of a whole Arrow batch at once.

Python tasks receive text columns as Arrow arrays.  Their UTF-8 bytes already lie one after
another in memory, so words, shingles and n-grams are found with array operations, and no
Python string is made.  A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skein.session import new_run_dir, ship_package

SLICE_BYTES = 1 << 20
_LIBC = ctypes.CDLL(None)
_HELD: dict[tuple, tuple[int | None, Any]] = {}

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _CODES[_LOWER]
_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < count:
        size = max(count, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:count], _POWERS["down"][:count]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them, one more than rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch between rows into parts of about ``SLICE_BYTES``, each with its bytes and offsets."""
    _drop_held()
    data, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    release()


def _stage() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None


def held_for_stage(make: Callable) -> Callable:
    """Keep what ``make`` returns while a worker's tasks use it, and give it up in later stages that do not.

    Python workers outlive a stage, and the large tables of one step would take memory from the next.
    """
    @wraps(make)
    def get(*arguments):
        key = (make.__module__, make.__qualname__, *arguments)
        made = _HELD[key][1] if key in _HELD else make(*arguments)
        _HELD[key] = (_stage(), made)
        return made

    return get


def _drop_held() -> None:
    stage = _stage()
    past = [key for key, (used, _) in _HELD.items() if used != stage]
    for key in past:
        del _HELD[key]
    if past:
        release()


def release() -> None:
    """Give freed memory back to the system.

    Python workers stay alive between tasks, several on each executor, and would otherwise keep what
    their largest batch took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(_LIBC, "malloc_trim", None)
    if trim is not None:
        trim(0)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word number (one more than rows).

    A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
    and carriage return; it never crosses from one row into the next.
    """
    solid = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    starts = np.flatnonzero(solid & ~(before & ~cut[:-1]))
    ends = np.flatnonzero(solid & ~(after & ~cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``starts`` must ascend and spans must not nest."""
    out = np.empty(len(starts), dtype=np.uint64)
    codes = _LOWER_CODES if lower else _CODES
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        up, down = _powers(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * up[:-1], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)
        first = last
    return mixed(out)


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive parts of a number array as a binary column; ``offsets`` count values."""
    width = values.dtype.itemsize
    buffers = [None, pa.py_buffer((offsets * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def list_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive parts of a number array as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it again.

    The written files end the lineage: when an executor is lost, later steps read them again
    and nothing before them runs twice.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ready(df: DataFrame) -> SparkSession:
    """The session of ``df``, with this package importable in its Python tasks."""
    ship_package(df.sparkSession)
    return df.sparkSession
