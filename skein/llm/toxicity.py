"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models give the probability of an expression, a word or its stem, from the number of
different documents it occurs in rather than from how often it is repeated.  Each count is lowered
by a fixed discount, and what that frees goes to the backoff distribution, which both classes
share.  A rare expression is therefore about as likely in either class, and only expressions that
one class clearly prefers tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from skein.llm.texts import mixed, ready, saved, slices, span_hashes, word_bounds

ORDERS = (1 << 30, 5, 4)
DISCOUNT = 2
UNSEEN = 1 << 20
CALIBRATION_PARTS = 5


def expressions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every word at each order, and where each text's words begin.

    The orders are the whole word, its first five bytes and its first four.  ASCII letters are
    lower-cased, and a full stop, comma, exclamation or question mark after a word is left out.
    A key has the order in its first two bits, then a hash, and a last bit of 0.
    """
    starts, ends, first = word_bounds(data, offsets)
    marked = np.isin(data[ends - 1], np.frombuffer(b".,!?", np.uint8)) & (ends - starts > 1)
    ends = ends - marked
    keys = [span_hashes(data, starts, np.minimum(ends, starts + length), lower=True) >> np.uint64(3) << np.uint64(1)
            | np.uint64(order << 62) for order, length in enumerate(ORDERS)]
    return np.array(keys), first


@dataclass
class ToxicityModel:
    """The log of an expression's toxic over its ordinary probability, by ascending key.

    Expressions in at most ``DISCOUNT`` documents of either class all have the ratio of their
    order in ``others``, so they need no entry.
    """

    keys: np.ndarray
    ratios: np.ndarray
    others: np.ndarray
    middle: float = 0.0

    def _ratio(self, order: int, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), self.others[order])
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], self.others[order])

    def compare(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest log-likelihood ratio of any expression, normalised by the number of orders.

        One toxic expression marks a text however long it is.  Texts without words get -infinity.
        """
        keys, first = expressions(data, offsets)
        _, one, word = np.unique(keys[0], return_index=True, return_inverse=True)
        ratio = (sum(self._ratio(order, keys[order][one]) for order in range(len(ORDERS))) / len(ORDERS))[word]
        best = np.full(len(first) - 1, -np.inf)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            best[filled] = np.maximum.reduceat(ratio, first[filled])
        return best


def _log_ratios(own: np.ndarray, total: np.ndarray, low: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Log ratios of expressions from ``own``, their documents per class (ordinary, toxic).

    For their order, ``total`` is the sum of these counts per class, ``low`` the sum of what the
    discount takes of them, and ``different`` the number of expressions.
    """
    shared = (own.sum(axis=0) + 0.5) / (total.sum(axis=0) + 0.5 * different + UNSEEN)
    total = np.maximum(total, 1)
    chance = np.maximum(own - DISCOUNT, 0) / total + np.maximum(low, 1) / total * shared
    return np.log(chance[1] / chance[0])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (1 or 0) of all given rows; rows with nulls are left out.

    A fifth of the texts, chosen by their hash, is kept out of the counts and sets the ratio from
    which a text counts as toxic.  Every expression has counts of its own, so the model grows with
    the number of expressions that occur in more than ``DISCOUNT`` documents of a class.
    """
    ready(labelled)
    rows = saved(labelled.where("text is not null and toxic in (0, 1)").select(
        "text", F.col("toxic").cast("int").alias("toxic"),
        (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_PARTS)) == 0).alias("apart")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                keys, first = expressions(data, offsets)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                toxic, salt = part.column(1).to_numpy()[text].astype(np.uint64), mixed(text + 1)
                for own in keys:
                    once = np.unique(own ^ salt, return_index=True)[1]
                    found, n = np.unique(own[once] | toxic[once], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    classes = ["ordinary", "toxic"]
    counts = saved(rows.where("not apart").select("text", "toxic").mapInArrow(count, "key long, n long")
                   .groupBy(F.expr("key & -2L").alias("key"))
                   .agg(*(F.sum(F.when(F.expr(f"key & 1L = {i}"), F.col("n")).otherwise(0)).alias(name) for i, name in enumerate(classes))),
                   "expressions")
    sums = np.zeros((5, len(ORDERS)))
    for order, *values in counts.groupBy(F.shiftrightunsigned("key", 62).cast("int")).agg(
            *(F.sum(name) for name in classes), *(F.sum(F.least(name, F.lit(DISCOUNT))) for name in classes), F.count("*")).collect():
        sums[:, order] = values
    total, low, different = sums[:2], sums[2:4], sums[4]
    table = counts.where((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = (keys >> np.uint64(62)).astype(np.int64)
    ratios = _log_ratios(np.array([table.column(name).to_numpy() for name in classes]), total[:, order], low[:, order], different[order])
    ascending = np.argsort(keys)
    model = ToxicityModel(keys[ascending], ratios[ascending].astype(np.float32), _log_ratios(np.zeros((2, len(ORDERS))), total, low, different))

    ratio = F.round(_compared(rows, model), 1)
    table = rows.where("apart").groupBy(ratio.alias("ratio")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    table = table[np.isfinite(table["ratio"])].sort_values("ratio", ascending=False)
    if len(table) and table["toxic"].sum():
        hits, chosen = table["toxic"].cumsum().to_numpy(), table["n"].cumsum().to_numpy()
        balance = 2 * hits / (chosen + table["toxic"].sum())
        best = np.flatnonzero(balance == balance.max())
        edges = np.append(table["ratio"].to_numpy(), table["ratio"].min() - 0.1)
        model.middle = float((edges[best[0]] + edges[best[-1] + 1]) / 2)
    return model


def _compared(rows: DataFrame, model: ToxicityModel):
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(DoubleType())
    def compare(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        return pd.Series(np.concatenate([shared.value.compare(data, offsets) for _, data, offsets in slices(batch)] or [np.zeros(0)]))

    return compare("text")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``score``, from 0 to 1, from the whole text.

    Above 0.5 a text is more likely toxic than not.  Null and blank texts score 0.
    """
    ready(documents)
    ratio = _compared(documents, model)
    return documents.withColumn("score", 1 / (1 + F.exp(F.lit(model.middle) - ratio)))
