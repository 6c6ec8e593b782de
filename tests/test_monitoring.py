"""Saved outputs follow their tables, training ignores batch sizes, filters reach the scan; monitoring."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from skein.operators.columns import filter_valid_rows
from skein.plans import taxi_monitoring
from skein.plans.taxi_dataset_job import taxi_dataset_job
from skein.session import new_run_dir


def test_dataset_job_sees_a_replaced_table(spark):
    folder = new_run_dir(spark, "replaced")
    trips = spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_trips.parquet")
    trips.limit(200).write.parquet(f"{folder}/taxi_trips.parquet")
    before = taxi_dataset_job(spark, folder, rate=1.0).count()
    trips.write.mode("overwrite").parquet(f"{folder}/taxi_trips.parquet")
    assert (before, taxi_dataset_job(spark, folder, rate=1.0).count()) == (200, trips.count())


def test_birth_filters_reach_the_scan(spark):
    births = spark.read.parquet(f"{tables_dir('sf0.001')}/natality.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = filter_valid_rows(births, "year", 1980, 2004, ["month"])._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(month,0)" in plan and "GreaterThanOrEqual(year,1980)" in plan


def test_calibration_error_merges_buckets(spark):
    rows = [("m", 0, 1, 0, 0.0), ("m", 1000, 1, 1, 0.1), ("m", 1001, 2, 1, 0.4), ("m", 10001, 1, 1, 1.0)]
    histogram = spark.createDataFrame(rows, "model string, bucket int, example_count long, label_sum long, prediction_sum double")
    row = taxi_monitoring.calibration_error(histogram, ["model"]).first()
    assert row.example_count == 5
    assert row.calibration_error == pytest.approx((0.9 + 0.6 + 0.0) / 5)


def test_model_comparison_uses_the_latest_shared_scores(spark):
    folder = new_run_dir(spark, "compared")
    trips = [("t1", 5.0, 10.0), ("t2", 0.0, 10.0), ("t3", 5.0, 10.0)]
    scores = [(1, "t1", "a", 1, 0.2), (2, "t1", "a", 2, 0.9), (3, "t1", "b", 1, 0.8), (4, "t2", "a", 1, 0.1),
              (5, "t2", "b", 1, 0.7), (6, "t3", "a", 1, 0.5), (6, "t3", "a", 1, 0.5), (7, "t1", "b", 3, None)]
    spark.createDataFrame(trips, "unique_key string, tips double, fare double").write.parquet(f"{folder}/taxi_trips.parquet")
    frame = spark.createDataFrame(scores, "score_id long, unique_key string, model_name string, at long, prediction double")
    frame.withColumn("scored_at", F.timestamp_seconds("at")).write.parquet(f"{folder}/trip_scores.parquet")
    row = taxi_monitoring.model_comparison_job(spark, folder).collect()
    assert len(row) == 1
    assert (row[0].model_a, row[0].model_b, row[0].example_count, row[0].agreement) == ("a", "b", 2, 0.5)
    assert row[0].log_loss_a == pytest.approx(-(np.log(0.9) + np.log(0.9)) / 2, rel=1e-5)
    assert row[0].auc_a == pytest.approx(1.0)


def test_value_ranks_coverage_and_skew(spark):
    tables = tables_dir("sf0.01")
    examples = taxi_dataset_job(spark, tables).toPandas()
    ranks = taxi_monitoring.value_rank_histogram(spark, tables).toPandas()
    train = examples[examples["split"] == "train"]
    counts = train["payment_type"].value_counts()
    own = ranks[(ranks["split"] == "train") & (ranks["feature"] == "payment_type")].sort_values("rank")
    assert own["count"].tolist() == sorted(counts.tolist(), reverse=True)[:1000]
    for row in taxi_monitoring.split_feature_coverage(spark, tables).where("has_domain").collect():
        rows = examples[examples["split"] == row.split][row.feature]
        assert row.num_in_domain == rows.isin(train[row.feature].dropna().unique()).sum()
        assert (row.num_rows, row.num_present) == (len(rows), rows.notna().sum())
    requests = spark.read.parquet(f"{tables}/trip_requests.parquet").toPandas()
    for row in taxi_monitoring.training_serving_skew(spark, tables).where("feature in ('company', 'trip_start_hour')").collect():
        apart = train[row.feature].value_counts(normalize=True).sub(requests[row.feature].value_counts(normalize=True), fill_value=0)
        assert row.distance == pytest.approx(apart.abs().max())
        assert row.serving_missing == pytest.approx(requests[row.feature].isna().mean())
