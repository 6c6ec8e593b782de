"""Headerless CSV lines per split, and reading such shards back under named columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_lines(df: DataFrame, path: str, line: str = "line", partition_by: str | None = "split") -> None:
    """Write one text line per row, one folder per ``partition_by`` value; replaces earlier output."""
    columns = [partition_by, line] if partition_by else [line]
    df.select(*columns).write.mode("overwrite").partitionBy(*([partition_by] if partition_by else [])).text(path)


def read_lines(spark: SparkSession, path: str, line: str = "line") -> DataFrame:
    """Read text lines back; partition folders come back as columns."""
    return spark.read.text(path).withColumnRenamed("value", line)


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "None") -> DataFrame:
    """Read every headerless CSV shard of a folder with the given column names and types.

    ``null_value`` marks missing fields; booleans parse 'True' and 'False' in any case.
    """
    return (spark.read.schema(schema).option("header", "false").option("nullValue", null_value)
            .option("mode", "FAILFAST").csv(path))


def csv_text_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quoted CSV text of the given columns, for exports that need Spark's usual quoting."""
    return df.select(F.to_csv(F.struct(*columns)).alias("line"))
