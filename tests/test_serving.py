"""Scoring requests: schema checks on every path, and quality once the tips are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators.schema import FeatureSchema, FeatureSpec, SchemaViolation, guarded, require_schema
from skein.plans import taxi_model as M
from skein.session import new_run_dir
from skein.sources.stores import path_exists
from skein.sources.tables import read_table
from skein.streaming import taxi as S


def test_quality_counts_each_settled_request_once(spark):
    # Made-up requests: 1 was sent twice and settled twice, 2 has no tip row, 3 and 4 hold gaps.
    scored = spark.createDataFrame([(1, 5, 10.0, 0.9), (2, 5, 10.0, 0.8), (3, 6, None, 0.2), (4, 6, float("nan"), 0.1)],
                                   "request_id long, trip_start_hour long, fare double, probability double")
    tips = spark.createDataFrame([(1, 3.0), (1, 3.0), (3, 1.0), (4, 1.0), (9, 1.0)], "request_id long, tips double")
    rows = sorted(tuple(r) for r in M.request_quality(scored, tips).collect())
    assert rows == [(5, 1, 0.9), (6, 0, 0.1), (6, 1, 0.2)]


def test_served_quality_laws(spark, odd):
    rows = M.served_model_quality_job(spark, odd).collect()
    overall = [r for r in rows if r.is_overall]
    hourly = [r for r in rows if not r.is_overall]
    tips = read_table(spark, odd, "request_tips").select("request_id").distinct()
    expected = read_table(spark, odd, "trip_requests").select("request_id").distinct().join(tips, "request_id").count()
    assert len(overall) == 1 and overall[0].example_count == expected == sum(r.example_count for r in hourly)
    assert all(0 <= r.prediction_mean <= 1 and 0 <= r.label_mean <= 1 and (r.auc is None or 0 <= r.auc <= 1) for r in rows)


def test_no_path_scores_requests_that_break_the_schema(spark, small):
    requests = read_table(spark, small, "trip_requests")
    required = [f.name for f in M.request_schema(spark, small).features if f.required][0]
    landing = new_run_dir(spark, "bad-requests")
    gap = F.when(F.col("request_id") % 50 != 0, F.col(required))
    requests.withColumn(required, gap).write.parquet(f"{landing}/requests.parquet")
    for table in ("taxi_trips", "request_tips"):
        read_table(spark, small, table).write.parquet(f"{landing}/{table}.parquet")
    bad = spark.read.parquet(f"{landing}/requests.parquet")
    with pytest.raises(SchemaViolation, match=required):
        M.score_requests(spark, small, bad)
    work = new_run_dir(spark, "bad-stream")
    with pytest.raises(Exception, match="break the feature schema"):
        S.stream_score_requests(spark, small, source=f"{landing}/requests.parquet/*", folder=work)
    assert not path_exists(spark, f"{work}/scores/_spark_metadata/0")


def test_lists_and_single_values_are_different_types(spark):
    schema = FeatureSchema([FeatureSpec("x", "INT", required=True, single_valued=False)])
    lists = spark.sql("SELECT array(id) AS x, 1 AS y FROM range(2)")
    require_schema(lists, schema)
    assert guarded(lists, schema, "y").count() == 2
    single = spark.range(2).withColumnRenamed("id", "x")
    with pytest.raises(SchemaViolation, match="x: 2"):
        require_schema(single, schema)
    with pytest.raises(SchemaViolation, match="x"):
        guarded(single, schema, "x")


def test_scores_stay_the_same_after_saving(spark, small):
    rows = M.reload_model_and_score(spark, small).collect()
    assert rows and all(r.before == r.after and 0 <= r.before <= 1 for r in rows)
