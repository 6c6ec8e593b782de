"""Streaming jobs over arriving rows, run with Structured Streaming.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where it
stopped: the file sink's commit log makes appends exactly-once, and aggregations keep their
totals in the state store (the session's state store provider; RocksDB suits large state).
``run_available`` processes everything that has arrived and returns; run it on a schedule,
or start the same query with a processing-time trigger to keep it running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skein.functions.dates import seconds_of, utc_hour
from skein.functions.hashing import selection_chance
from skein.functions.values import big_tip_label
from skein.operators.sampling import hash_split
from skein.operators.schema import FeatureSchema, guarded


def arriving(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` (a folder, a glob or a file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file is streamed through a glob that matches only it, since a file
        # source's base path must be a folder.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all arrived data."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def split_arriving_trips(trips: DataFrame, output: str, checkpoint: str, rate: float, fraction: float,
                         key: str = "unique_key") -> StreamingQuery:
    """Append each arriving trip, with all its columns, to the train or eval folder by its key hash.

    The split is a function of the key alone, so it never depends on arrival time or batch
    boundaries, and late rows are routed like any other.
    """
    keyed = trips.withColumn("_u", selection_chance(F.col(key)))
    routed = hash_split(keyed, "_u", rate, fraction).drop("_u")
    return (routed.writeStream.format("parquet").partitionBy("split").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))


def _overwrite_batch(output: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write


def presence_counts(rows: DataFrame, features: Sequence[str], output: str, checkpoint: str) -> StreamingQuery:
    """Keep row and per-feature present counts of arriving rows; the totals table is replaced
    by the complete, current totals after every batch."""
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(features)])
    return (counts.writeStream.outputMode("complete").foreachBatch(_overwrite_batch(output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def presence_table(totals: DataFrame, features: Sequence[str], types: dict[str, str]) -> DataFrame:
    """One row per feature from the totals table."""
    structs = [F.struct(F.lit(c).alias("feature"), F.lit(types[c]).alias("type"),
                        F.col("_rows").alias("num_rows"), F.col(f"_p{i}").alias("num_present"),
                        (F.col("_rows") - F.col(f"_p{i}")).alias("num_missing"))
               for i, c in enumerate(features)]
    return totals.select(F.inline(F.array(*structs)))


def score_slice_totals(scores: DataFrame, trips: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Per model and start hour: examples, label sum and prediction sum of arriving scores.

    A re-delivered score (same ``score_id``) counts once however late it comes: the ids seen
    are kept in the state store.  Trips are a static table: copies collapse by key, and each
    score is joined to its trip's label and hour.
    """
    labelled = trips.groupBy("unique_key").agg(
        F.min(utc_hour(seconds_of(trips, "trip_start_timestamp"))).alias("trip_start_hour"),
        F.min(big_tip_label(F.col("tips"), F.col("fare"))).alias("label"))
    distinct_scores = scores.dropDuplicates(["score_id"]).where(F.col("prediction").isNotNull())
    joined = distinct_scores.join(labelled, on="unique_key", how="inner")
    totals = joined.groupBy("model_name", "trip_start_hour").agg(
        F.count(F.lit(1)).alias("example_count"), F.sum("label").alias("label_sum"),
        F.sum("prediction").alias("prediction_sum"))
    return (totals.writeStream.outputMode("complete").foreachBatch(_overwrite_batch(output))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def slice_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Overall and per-hour count, label mean and prediction mean from the totals table."""
    overall = totals.groupBy("model_name").agg(
        F.sum("example_count").alias("n"), F.sum("label_sum").alias("l"), F.sum("prediction_sum").alias("p")
    ).select("model_name", F.lit(True).alias("is_overall"), F.lit(None).cast("long").alias("trip_start_hour"),
             "n", "l", "p")
    hourly = totals.where(F.col("trip_start_hour").isNotNull()).select(
        "model_name", F.lit(False).alias("is_overall"), "trip_start_hour",
        F.col("example_count").alias("n"), F.col("label_sum").alias("l"), F.col("prediction_sum").alias("p"))
    both = overall.unionByName(hourly)
    return both.select("model_name", "is_overall", "trip_start_hour", F.col("n").cast("long").alias("example_count"),
                       (F.col("l") / F.col("n")).alias("label_mean"), (F.col("p") / F.col("n")).alias("prediction_mean"))


def score_arriving(requests: DataFrame, model: PipelineModel, schema: FeatureSchema, output: str, checkpoint: str,
                   key: str = "request_id") -> StreamingQuery:
    """Score arriving raw requests with a saved serving model (append, exactly once).

    A batch with a request that breaks the feature schema stops the stream; none of it is written.
    """
    scored = guarded(model.transform(requests), schema, "probability").select(key, F.col("probability").cast("double").alias("probability"))
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
