"""From raw documents to packed training sequences, one stage after another.

Each stage takes a session, its documents and the folder of tables, and returns a DataFrame that
is written to the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.llm.language import fit_languages, identify
from skein.llm.lines import remove_repeated_lines
from skein.llm.mixing import mixed_documents
from skein.llm.ngram_join import near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.similar import may_be_among
from skein.llm.texts import saved

LEAST_LANGUAGE_SCORE = 0.3


def _carried(documents: DataFrame) -> DataFrame:
    """doc_id, text and lang, with the whole row in ``_row``, where no new column can replace its own."""
    return documents.select("doc_id", "text", "lang", F.struct(*documents.columns).alias("_row"))


def _like(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the length of the text brought up to date."""
    if "n_chars" in columns:
        documents = documents.withColumn("n_chars", F.length("text").cast("long"))
    return documents.select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labels name."""
    found = identify(_carried(docs), fit_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier one, and documents that had nothing else."""
    left = remove_repeated_lines(_carried(docs), percent=80).where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return _like(left.select("_row.*", F.col("text").alias("_text")).withColumn("text", F.col("_text")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies: five-word shingles, similarity 0.8.

    Of rows that repeat both doc_id and text one stays; other rows with one doc_id stay or go together.
    """
    others = saved(near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id"), "later-copies")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only texts that may have to go are moved for the exact join.
    doubtful = may_be_among(others.union(repeated))("doc_id")
    judged = docs.where(doubtful).join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.where(~doubtful).union(judged.select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the number of words that its weight gives it."""
    return _like(mixed_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokens of all documents into sequences of 4,096."""
    return pack_documents(docs, capacity=4096)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
