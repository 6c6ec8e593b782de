"""Stores: example folders, statistics, schemas and evaluation results on shared storage.

Tables are written with Spark's file committer in ``overwrite`` mode: task output stays in a
hidden staging folder until the job commits, so readers never see a partial result, and a
rerun replaces an earlier or aborted attempt instead of appending to it.  Small documents
(schemas, metric files) are single-line JSON written through Spark, so they live on the same
storage as the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skein.operators.schema import FeatureSchema


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, published only when the whole job commits; replaces earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table`` (partition columns come back as columns)."""
    return spark.read.parquet(path)


def save_document(spark: SparkSession, document: dict | list | str, path: str) -> None:
    """Save a small JSON document as one line of text."""
    text = document if isinstance(document, str) else json.dumps(document, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_document(spark: SparkSession, path: str) -> str:
    """Load a document saved by ``save_document``."""
    rows = spark.read.text(path).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one document line in {path}, found {len(rows)}")
    return rows[0]["value"]


def save_schema(spark: SparkSession, schema: FeatureSchema, path: str) -> None:
    """Save an inferred feature schema."""
    save_document(spark, schema.to_json(), path)


def load_schema(spark: SparkSession, path: str) -> FeatureSchema:
    """Reload a feature schema saved by ``save_schema``."""
    return FeatureSchema.from_json(load_document(spark, path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster's Hadoop client reaches."""
    filesystem, target = _hadoop(spark, path)
    return bool(filesystem.exists(target))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a committed write (Spark's success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system as Spark sees them; without a scheme, the cluster's default one."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def write_small_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small new file from the driver: to a hidden name first, then moved into place."""
    filesystem, target = _hadoop(spark, path)
    hidden = _hadoop(spark, f"{target.getParent()}/.{target.getName()}.writing")[1]
    stream = filesystem.create(hidden, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    if not filesystem.rename(hidden, target):
        raise OSError(f"cannot move {hidden} to {target}")


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as one written by ``write_small_file``."""
    filesystem, target = _hadoop(spark, path)
    stream = filesystem.open(target)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def newest_file(spark: SparkSession, folder: str, ending: str) -> str | None:
    """The file with this ending that was last written into a folder; None when there is none."""
    filesystem, target = _hadoop(spark, folder)
    if not filesystem.exists(target):
        return None
    files = [(status.getModificationTime(), status.getPath().getName(), status.getPath().toString())
             for status in filesystem.listStatus(target)]
    return max((f for f in files if f[1].endswith(ending) and not f[1].startswith(".")), default=(0, "", None))[2]


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file this process wrote earlier in the same run."""
    filesystem, target = _hadoop(spark, path)
    filesystem.delete(target, False)
