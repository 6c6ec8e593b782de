"""Example sets from any query: sampled, split, written, profiled and described by a schema.

The query is the user's own.  It needs a text key and columns that examples can hold: whole
numbers, floating-point numbers, text, or lists of one of these.  Everything else follows from its
schema, so an unsupported column fails while the plan is built, before any row is read.

Statistics and schema come from the written examples: one pass over all numbers, one that counts
text values, and for lists those that need their single values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.hashing import selection_chance
from skein.operators.columns import feature_type_name, to_examples
from skein.operators.profile import example_statistics, string_value_counts
from skein.operators.sampling import TRAIN, hash_split, shuffle_rows
from skein.operators.schema import schema_from_statistics
from skein.sources.stores import read_store, save_schema, write_table

KEY = "row_id"


@dataclass
class ExampleSets:
    """Where a run left its example sets and what belongs to them."""

    folder: str

    @property
    def examples(self) -> str:
        return f"{self.folder}/examples"

    @property
    def statistics(self) -> str:
        return f"{self.folder}/statistics"

    @property
    def value_counts(self) -> str:
        return f"{self.folder}/value_counts"

    @property
    def schema(self) -> str:
        return f"{self.folder}/schema"

    def split_folder(self, split: str) -> str:
        return f"{self.examples}/split={split}"


def split_examples(rows: DataFrame, rate: float, fraction: float, key: str = KEY, salt: int = 0) -> DataFrame:
    """The sampled rows of a query as examples with their split, in random but repeatable order.

    The key alone decides whether a row is kept and in which split, so copies of a row stay
    together and a feature can change without moving its row.  Rows without a key are left out.
    """
    if key not in rows.columns or not isinstance(rows.schema[key].dataType, T.StringType):
        raise TypeError(f"the query must return a text column named {key}")
    if {"split", "_chance", "_shuffle_key"} & set(rows.columns):
        raise ValueError("split, _chance and _shuffle_key are names that the example sets need themselves")
    examples = to_examples(rows, exclude=[key]).withColumn("_chance", selection_chance(F.col(key)))
    kept = hash_split(examples, "_chance", rate, fraction)
    return shuffle_rows(kept, [key], salt=salt).select("split", *[c for c in rows.columns if c != key])


def build_example_sets(rows: DataFrame, folder: str, rate: float, fraction: float, key: str = KEY,
                       salt: int = 0) -> ExampleSets:
    """Write train and eval examples, the statistics of both and the schema inferred from train.

    Text values are counted once per split; statistics, schema and later reports use these counts.
    """
    spark, out = rows.sparkSession, ExampleSets(folder)
    examples = split_examples(rows, rate, fraction, key, salt)
    features = [c for c in examples.columns if c != "split"]
    write_table(examples, out.examples, partition_by=["split"])
    written = spark.read.schema(examples.schema).parquet(out.examples)
    texts = [c for c in features if feature_type_name(examples.schema[c].dataType) == "STRING"]
    no_counts = spark.createDataFrame([], "split string, feature string, value string, count long")
    write_table(string_value_counts(written, texts, ["split"]) if texts else no_counts, out.value_counts)
    counts = read_store(spark, out.value_counts)
    write_table(example_statistics(written, features, "split", counts), out.statistics)
    train = [table.where(F.col("split") == TRAIN) for table in (read_store(spark, out.statistics), counts)]
    save_schema(spark, schema_from_statistics(examples.drop("split").schema, *train), out.schema)
    return out
