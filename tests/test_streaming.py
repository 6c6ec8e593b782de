"""Streaming jobs restart from their checkpoint without losing or repeating rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.plans import taxi_dataset as D
from skein.session import new_run_dir
from skein.streaming import jobs


def test_split_stream_restarts_without_loss_or_repeats(spark, odd):
    trips = D.trips_table(spark, odd)
    landing = new_run_dir(spark, "landing")
    first, second = trips.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{landing}/batch=1")
    work = new_run_dir(spark, "stream-test")
    schema = trips.schema

    def run():
        stream = jobs.arriving(spark, f"{landing}/*", schema, files_per_batch=1)
        jobs.run_available(jobs.split_arriving_trips(stream, f"{work}/out", f"{work}/checkpoint", 0.1, 0.75))

    run()
    second.write.parquet(f"{landing}/batch=2")
    run()
    run()
    got = spark.read.parquet(f"{work}/out").select("unique_key", "split")
    want = D.hash_split_trips(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_score_copies_count_once(spark, odd):
    from skein.streaming import taxi as S
    from skein.plans import taxi_evaluation as V

    streamed = S.stream_sliced_metrics(spark, odd)
    batch = V.sliced_metrics_by_hour(spark, odd).select(
        "model_name", "is_overall", "trip_start_hour", "example_count")
    a = streamed.select("model_name", "is_overall", "trip_start_hour", "example_count")
    assert a.exceptAll(batch).count() == 0 and batch.exceptAll(a).count() == 0
    assert streamed.where(F.col("label_mean") > 1).count() == 0


def test_redelivered_scores_in_a_later_batch_count_once(spark, odd):
    from skein.plans import taxi_evaluation as V
    from skein.sources.tables import read_table
    from skein.streaming import taxi as S

    scores = read_table(spark, odd, "trip_scores")
    landing = new_run_dir(spark, "score-landing")
    first, second = scores.randomSplit([0.6, 0.4], seed=5)
    first.write.parquet(f"{landing}/batch=1")
    folder = new_run_dir(spark, "score-stream")
    S.stream_sliced_metrics(spark, odd, source=f"{landing}/*", folder=folder)
    # The second delivery repeats a sample of the first one besides new rows.
    second.unionByName(first.sample(fraction=0.3, seed=2)).write.parquet(f"{landing}/batch=2")
    streamed = S.stream_sliced_metrics(spark, odd, source=f"{landing}/*", folder=folder)
    batch = V.sliced_metrics_by_hour(spark, odd).select("model_name", "is_overall", "trip_start_hour", "example_count")
    got = streamed.select("model_name", "is_overall", "trip_start_hour", "example_count")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_trips_are_read_once_for_all_scores_that_have_arrived(spark, odd):
    from skein.sources.tables import read_table
    from skein.streaming import taxi as S

    landing, folder = new_run_dir(spark, "score-files"), new_run_dir(spark, "score-stream")
    read_table(spark, odd, "trip_scores").repartition(4).write.parquet(landing)
    got = S.stream_sliced_metrics(spark, odd, source=landing, folder=folder).select("model_name", "trip_start_hour", "example_count")
    want = S.stream_sliced_metrics(spark, odd).select("model_name", "trip_start_hour", "example_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.text(f"{folder}/checkpoint/commits/*").select("_metadata.file_path").distinct().count() == 1
