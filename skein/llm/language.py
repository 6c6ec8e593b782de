"""Language identification with one Bloom filter that answers for all languages at once.

The filter is cut into bit planes: each slot holds one bit per language.  Looking up an n-gram
reads a few slots and combines them, which gives all languages that contain it.  A text's hits are
counted per language, less what the filter reports by accident, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skein.llm.texts import mixed, ready, saved, slices

SLOT_BITS = 21
PROBES = 2
_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte windows that hold a letter, and where each text's begin.

    ASCII letters are lower-cased and every other ASCII byte counts as a space; each text has a
    space on either side.  Windows with two spaces in a row are left out, except those of a single
    letter that nothing follows, so every text with a letter has a window.
    """
    rows = len(offsets) - 1
    folded = np.full(len(data) + 3 * rows + 3, 32, dtype=np.uint32)
    folded[np.arange(len(data)) + np.repeat(3 * np.arange(rows), np.diff(offsets)) + 1] = _FOLD[data]
    windows = folded[:-3] | folded[1:-2] << 8 | folded[2:-1] << 16 | folded[3:] << 24
    blank = folded == 32
    double = blank[:-3] & blank[1:-2] | blank[1:-2] & blank[2:-1] | blank[2:-1] & blank[3:]
    alone = blank[:-3] & ~blank[1:-2] & blank[2:-1] & blank[3:]
    kept = np.flatnonzero(~double | alone)
    return windows[kept], np.searchsorted(kept, np.append(offsets[:-1] + 3 * np.arange(rows), len(windows)))


def _slots(windows: np.ndarray) -> list[np.ndarray]:
    spread = mixed(windows)
    return [(spread >> np.uint64(21 * i) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """Learned languages, the filter's planes of 64 languages each, and accidental hit rates."""

    languages: list[str]
    planes: list[np.ndarray]
    accidents: np.ndarray

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each text's n-grams that each language contains, and the number of n-grams."""
        windows, first = grams(data, offsets)
        counts = np.diff(first)
        hits = np.zeros((len(counts), len(self.languages)))
        slots = _slots(windows)
        for number, plane in enumerate(self.planes):
            masks = plane[slots[0]]
            for slot in slots[1:]:
                masks = masks & plane[slot]
            for bit in range(min(64, len(self.languages) - 64 * number)):
                sums = np.append(0, np.cumsum(masks >> plane.dtype.type(bit) & plane.dtype.type(1), dtype=np.int64))
                hits[:, 64 * number + bit] = sums[first[1:]] - sums[first[:-1]]
        shares = hits / np.maximum(counts, 1)[:, None]
        return np.clip((shares - self.accidents) / (1 - self.accidents), 0, 1), counts


def fit_languages(labelled: DataFrame, rows_per_language: int = 20_000, dominance: float = 3.0) -> LanguageFilter:
    """Learn from ``text`` and ``lang``; null texts and languages are left out.

    At most about ``rows_per_language`` different texts of each language count, chosen by a hash
    of the text, and each counts once however many copies it has.  A language contains an n-gram whose rate there is at least 1 / ``dominance`` of its
    highest rate in any language.  The filter's size is fixed by ``SLOT_BITS``.
    """
    spark = ready(labelled)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    plan = spark.createDataFrame([(name, i, min(1.0, rows_per_language / sizes[name])) for i, name in enumerate(languages)],
                                 "lang string, number int, part double")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(plan), "lang").where(chance < F.col("part")).select("text", "number").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                windows, first = grams(data, offsets)
                number = np.repeat(rows.column(1).to_numpy().astype(np.uint64), np.diff(first))
                keys, many = np.unique(number << np.uint64(32) | windows, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(32)).astype(np.int32)),
                                                  pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(many)],
                                                 ["number", "gram", "n"])

    counts = saved(chosen.mapInArrow(count, "number int, gram long, n long").groupBy("number", "gram").agg(F.sum("n").alias("n")), "grams")
    totals = counts.groupBy("number").agg(F.sum("n").alias("total"))
    rated = counts.join(F.broadcast(totals), "number").withColumn("rate", F.col("n") / F.col("total"))
    best = F.max("rate").over(Window.partitionBy("gram"))
    members = rated.withColumn("best", best).where(F.col("rate") * dominance >= F.col("best")).select("number", "gram")

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for slot in _slots(frame["gram"].to_numpy()):
                yield pd.DataFrame({"plane": frame["number"] // 64, "slot": slot,
                                    "bits": np.left_shift(np.int64(1), frame["number"].to_numpy(dtype=np.int64) % 64)})

    filled = members.mapInPandas(slots, "plane int, slot int, bits long").groupBy("plane", "slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    small = np.uint8 if len(languages) <= 8 else np.uint64
    planes = []
    for number in range(-(-len(languages) // 64)):
        part = filled[filled["plane"] == number]
        plane = np.zeros(1 << SLOT_BITS, dtype=small)
        plane[part["slot"]] = part["bits"].to_numpy(dtype=np.int64).view(np.uint64).astype(small)
        planes.append(plane)
    filling = [float((planes[i // 64] >> small(i % 64) & small(1)).mean()) for i in range(len(languages))]
    return LanguageFilter(languages, planes, np.array(filling) ** PROBES)


def identify(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """All rows and columns of ``documents`` with lang_pred and score, from the whole text.

    The score is the share of the text's n-grams that the predicted language contains, from 0 to
    1.  Null texts, texts without letters, and all texts if nothing was learned, are ``und`` with
    score 0.  Ties go to the language that comes first by name.
    """
    shared = ready(documents).sparkContext.broadcast(model)
    result = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        names, scores = [], []
        for _, data, offsets in slices(batch):
            if not shared.value.languages:
                names += ["und"] * (len(offsets) - 1)
                scores += [0.0] * (len(offsets) - 1)
                continue
            shares, counts = shared.value.shares(data, offsets)
            best = shares.argmax(axis=1)
            names += [shared.value.languages[i] if n else "und" for i, n in zip(best, counts)]
            scores += np.where(counts > 0, shares.max(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    lettered = F.col("text").rlike(r"\p{L}")
    return documents.withColumn("_found", predict("text")).withColumn("_lettered", lettered).withColumns(
        {"lang_pred": F.when(F.col("_lettered"), F.col("_found.lang_pred")).otherwise("und"),
         "score": F.when(F.col("_lettered"), F.col("_found.score")).otherwise(0.0)}).drop("_found", "_lettered")
