"""Streaming versions of the taxi jobs, reading the tables' files as they arrive.

Each function takes the tables folder, streams the relevant table's Parquet files (or the
files arriving at ``source``), runs the stream over everything that has arrived and returns
the result read back from the job's output.  Calling it again with the same ``folder``
restarts from the checkpoint kept there: rows already processed are neither lost nor
repeated, and only new files are read.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skein.operators.columns import feature_type_name, to_examples
from skein.plans import taxi_preset as P
from skein.plans.taxi_model import model_for, request_schema
from skein.session import new_run_dir, ship_package
from skein.sources.tables import read_table, table_path
from skein.streaming import jobs


def stream_split_arriving_trips(spark: SparkSession, tables: str, source: str | None = None,
                                folder: str | None = None) -> DataFrame:
    """Arriving trips appended as full examples to train and eval folders by key hash; the folders read back.

    ``source`` is where trip files arrive (by default the trips table itself).
    """
    folder = folder or new_run_dir(spark, "stream-split")
    schema = read_table(spark, tables, P.TRIPS).schema
    trips = jobs.arriving(spark, source or table_path(tables, P.TRIPS), schema, files_per_batch=1)
    examples = to_examples(P.trip_base_query(trips)).withColumnRenamed(P.ROW_ID, "unique_key")
    jobs.run_available(jobs.split_arriving_trips(examples, f"{folder}/examples", f"{folder}/checkpoint",
                                                 P.SAMPLE_RATE, P.TRAIN_FRACTION))
    return spark.read.parquet(f"{folder}/examples").select("unique_key", "split")


def stream_profile_presence(spark: SparkSession, tables: str, source: str | None = None,
                            folder: str | None = None) -> DataFrame:
    """Presence counts per base-query feature of arriving trips, kept current."""
    folder = folder or new_run_dir(spark, "stream-presence")
    schema = read_table(spark, tables, P.TRIPS).schema
    trips = jobs.arriving(spark, source or table_path(tables, P.TRIPS), schema, files_per_batch=1)
    base = P.trip_base_query(trips)
    jobs.run_available(jobs.presence_counts(base, P.FEATURES, f"{folder}/totals", f"{folder}/checkpoint"))
    types = {c: feature_type_name(base.schema[c].dataType) for c in P.FEATURES}
    return jobs.presence_table(spark.read.parquet(f"{folder}/totals"), P.FEATURES, types)


def stream_sliced_metrics(spark: SparkSession, tables: str, source: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Per-model overall and per-hour count and means of arriving scores (copies once).

    Every batch reads all trips for their labels, so one batch takes all scores that have arrived.
    """
    folder = folder or new_run_dir(spark, "stream-metrics")
    schema = read_table(spark, tables, P.SCORES).schema
    scores = jobs.arriving(spark, source or table_path(tables, P.SCORES), schema)
    trips = read_table(spark, tables, P.TRIPS)
    jobs.run_available(jobs.score_slice_totals(scores, trips, f"{folder}/totals", f"{folder}/checkpoint"))
    return jobs.slice_metrics_from_totals(spark.read.parquet(f"{folder}/totals"))


def stream_score_requests(spark: SparkSession, tables: str, source: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Arriving trip requests scored with the saved serving model; the scores read back."""
    ship_package(spark)
    model = PipelineModel.load(model_for(spark, tables).serving)
    folder = folder or new_run_dir(spark, "stream-scores")
    schema = read_table(spark, tables, P.REQUESTS).schema
    requests = jobs.arriving(spark, source or table_path(tables, P.REQUESTS), schema, files_per_batch=1)
    jobs.run_available(jobs.score_arriving(requests, model, request_schema(spark, tables), f"{folder}/scores", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/scores").select("request_id", "probability")
