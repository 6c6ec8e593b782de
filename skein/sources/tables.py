"""Table sources: Parquet tables in a folder, and SQL queries over registered views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``{folder}/{name}.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the tables' files: their paths, lengths and modification times.

    It changes when a table is replaced or gains a file.  Only the file listing is read.
    """
    paths = [table_path(folder, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    digest = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return str(files.agg(F.count("*").alias("files"), F.sum(digest).alias("digest")).first())


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Register each table as a temporary view under its own name."""
    frames = {}
    for name in names:
        frame = read_table(spark, folder, name)
        frame.createOrReplaceTempView(name)
        frames[name] = frame
    return frames


def query_source(spark: SparkSession, query: str, views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The result of a user's SQL query as a dataset.

    ``views`` are registered first as temporary views; catalog tables work as they are.  The
    query is planned by Catalyst together with everything downstream, so filters and column
    choices made later still reach the scan.
    """
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def schema_probe(spark: SparkSession, query: str) -> list[tuple[str, str]]:
    """Column names and types of a query's result, without running it."""
    return [(f.name, f.dataType.simpleString()) for f in spark.sql(query).schema.fields]
