"""Exchange of taxi examples as gzip example-record shards, one folder per split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.sampling import EVAL, TRAIN
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset_job import dataset_for
from skein.session import new_run_dir
from skein.sources.stores import read_store
from skein.sources.tfrecord import read_records, write_records


def example_schema(df: DataFrame, columns: list[str] | None = None) -> T.StructType:
    """The example schema of the given columns (long, float or string)."""
    names = columns or df.columns
    return T.StructType([df.schema[c] for c in names])


def export_examples(examples: DataFrame, folder: str, splits: tuple[str, ...] = (TRAIN, EVAL)) -> dict[str, str]:
    """Write each split's examples as record shards into ``folder/<split>``."""
    paths = {}
    for split in splits:
        paths[split] = f"{folder}/{split}"
        write_records(examples.where(F.col("split") == split).drop("split"), paths[split])
    return paths


def read_split_folders(spark: SparkSession, paths: dict[str, str], schema: T.StructType) -> DataFrame:
    """Records of every split folder, with the split taken from the folder."""
    parts = [read_records(spark, f"{path}/part-*.tfrecord.gz", schema).withColumn("split", F.lit(split))
             for split, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def export_trip_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dataset job's train and eval examples as record shards and decode them again.

    Each split is read from its own example folder (partition pruning), so the export reads
    only the written examples, never the raw trips again.
    """
    examples = read_store(spark, dataset_for(spark, tables).examples)
    schema = example_schema(examples, P.FEATURES)
    paths = export_examples(examples, new_run_dir(spark, "taxi-records"))
    return read_split_folders(spark, paths, schema).select("split", *P.FEATURES)
