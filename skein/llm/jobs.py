"""Jobs over the corpus tables: each reads a folder of tables and returns one report.

The operators in this package return texts, spans and token ids; these jobs reduce them to
counts and checksums per document, so that two runs, or a run and its input, can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.llm import (
    chat,
    clusters,
    cutting_stock,
    language,
    lines,
    mixing,
    near_vectors as embeddings,
    ngram_join,
    packing,
    repeats,
    search,
    toxicity,
)

# Up to this many labels go to the documents, in about 40 bytes each; beyond it texts are shuffled.
BROADCAST_LABELS = 1 << 22


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    packed = packing.pack_documents(_table(spark, tables, "documents"), capacity=4096)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_full_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens that need no padding."""
    packed = cutting_stock.pack_without_padding(_table(spark, tables, "documents"), capacity=1024)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def cluster_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding of 64 components after three updates of 16 centroids."""
    found = clusters.cluster_vectors(_whole_vectors(spark, tables), clusters=16, rounds=3, components=64, seed=1)
    digest = F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document, repeats counted."""
    plan, draws = mixing.mix_sources(_table(spark, tables, "documents"))
    taken = draws.groupBy("key").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return plan.join(taken, "key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return lines.remove_repeated_lines(_table(spark, tables, "documents"), percent=80)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-copies that each document belongs to, by three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, tables, "documents"), words=3, percent=90)


def _part(column: str, parts: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", "lang", (_part("doc_id", 4) == 2).alias("held_out"))
    model = language.fit_languages(documents.where("not held_out"))
    return language.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", (_part("doc_id", 5) == 0).alias("held_out"))
    labels = _table(spark, tables, "labels").select("doc_id", "toxic").where(_part("doc_id", 5) != 0)
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    model = toxicity.fit_toxicity(documents.where("not held_out").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its formatted token ids.

    turns_sha256 covers role, line feed, text and line feed of each turn, and loss_sha256 all text
    under the loss mask.  Turns arrive in order and are digested one by one, so the length of a
    conversation does not matter.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, learned, sums, begun = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], False

        def row() -> pa.RecordBatch:
            values = [current, sums[0], turns.hexdigest(), sums[1], learned.hexdigest(), sums[2]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names)

        for batch in chat.read_batches(batches):
            done = []
            for conversation, _, role, text, loss, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if not begun or conversation != current:
                    if begun:
                        done.append(row())
                    current, turns, learned, sums, begun = conversation, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], True
                turns.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                sums = [sums[0] + 1, sums[1] + len(loss), sums[2] + chars]
            yield from done
        if begun:
            yield row()

    return chat.format_chats(conversations).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _whole_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings without missing or infinite components, in steps of 1/64."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return _table(spark, tables, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))


def top_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 closest vectors by integer inner product for every twentieth embedding."""
    vectors = _whole_vectors(spark, tables)
    return search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to, within its label."""
    return embeddings.near_vectors(_table(spark, tables, "embeddings"), threshold=0.93)


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = repeats.remove_repeats(_table(spark, tables, "documents"), length=200)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
