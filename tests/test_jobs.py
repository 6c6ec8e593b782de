"""Laws of the jobs: nesting samples, disjoint splits, transform reuse, schema checks, saved models."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import tables_dir
from skein.operators.schema import SchemaViolation, enforce_schema, infer_schema
from skein.operators.sampling import EVAL, TRAIN
from skein.plans import births, taxi_dataset as D, taxi_model as M, taxi_transform as X
from skein.plans.taxi_dataset_job import dataset_for, read_examples
from skein.plans.taxi_transform import transformed_columns
from skein.session import new_run_dir
from skein.sources.stores import load_schema


def keys(df):
    return {r[0] for r in df.select("unique_key").distinct().collect()}


def test_samples_nest_and_splits_partition_the_sample(spark, odd):
    small = keys(D.hash_sample_trips(spark, odd, rate=0.05))
    large = keys(D.hash_sample_trips(spark, odd, rate=0.1))
    assert small <= large
    split = D.hash_split_trips(spark, odd)
    train = keys(split.where(F.col("split") == TRAIN))
    evaluation = keys(split.where(F.col("split") == EVAL))
    assert not train & evaluation
    assert train | evaluation == large
    small_rate = D.sample_rate_comparison(spark, odd).where(F.col("rate") == 0.0001).collect()
    assert all(r["rows"] == r["in_large_train"] for r in small_rate)


def test_saved_transform_reproduces_fit_and_apply(spark, odd):
    dataset = dataset_for(spark, odd)
    fitted = X.transform_for(spark, odd)
    model = PipelineModel.load(fitted.transform)
    train = read_examples(spark, dataset, TRAIN)
    applied = transformed_columns(model.transform(train))
    written = X.analyze_and_transform_job(spark, odd)
    assert applied.exceptAll(written).count() == 0 and written.exceptAll(applied).count() == 0
    eval_rows = X.transform_job(spark, odd)
    vocabulary = next(stage for stage in model.stages if hasattr(stage, "vocabularies"))
    sizes = {len(v) for v in vocabulary.getOrDefault(vocabulary.vocabularies)}
    assert eval_rows.where(F.col("payment_type_xf") >= max(sizes) + 10).count() == 0


def test_schema_enforcement(spark, odd):
    schema = load_schema(spark, dataset_for(spark, odd).schema)
    required = [f.name for f in schema.features if f.required]
    assert "trip_start_timestamp" in required
    bad = read_examples(spark, dataset_for(spark, odd), EVAL).withColumn(
        "trip_start_timestamp", F.lit(None).cast("long"))
    with pytest.raises(SchemaViolation):
        enforce_schema(bad, schema)
    # Values outside a text domain are not violations.
    other = read_examples(spark, dataset_for(spark, odd), EVAL).withColumn("payment_type", F.lit("never seen"))
    enforce_schema(other, schema)


def test_inferred_domains(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("a", 3)], "s string, n long")
    schema = infer_schema(df, ["s", "n"])
    assert schema.get("s").domain == "s" and schema.get("s").values == ["a", "b"]
    assert schema.get("s").required and not schema.get("n").required
    assert schema.get("n").type == "INT" and schema.get("s").type == "BYTES"


def test_reloaded_model_scores_like_before(spark, small):
    rows = M.reload_model_and_score(spark, small).collect()
    assert rows and all(r["before"] == r["after"] and 0 <= r["before"] <= 1 for r in rows)


def test_model_job_beats_chance_at_scale(spark):
    folder = tables_dir("sf0.1")
    overall = [r for r in M.taxi_model_job(spark, folder).collect() if r["is_overall"]][0]
    assert overall["example_count"] >= 1000
    assert overall["auc"] >= 0.7


def test_linear_baseline_beats_chance_at_scale(spark):
    from skein.operators import evaluation as E

    scored = M.train_linear_baseline(spark, tables_dir("sf0.1")).withColumnRenamed("probability", "prediction")
    summary = E.with_overall(E.score_summary(scored, []), [], None)
    assert E.auc_metrics(summary, []).collect()[0]["auc"] >= 0.7


def test_births_lines_render_valid_records(spark, odd):
    limited = births.births_csv_job(spark, odd).collect()
    full = Counter((r["split"], r["line"]) for r in births.births_csv_export_full(spark, odd).collect())
    per_split = Counter(r["split"] for r in limited)
    available = Counter(s for s, _ in full.elements())
    for split in ["train", "eval", "test"]:
        assert per_split[split] == min(100, available[split])
    assert not Counter((r["split"], r["line"]) for r in limited) - full


def test_stringify_matches_python(spark, odd):
    import math

    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd}/natality.parquet").to_pylist()
    expected = {}
    for row in table:
        w = row["weight_pounds"]
        expected.setdefault(row["record_id"], set()).add(
            "None" if w is None else ("nan" if isinstance(w, float) and math.isnan(w) else str(w)))
    for r in births.stringify_births(spark, odd).collect():
        assert r["weight_pounds"] in expected[r["record_id"]]


def test_interrupted_job_leaves_no_partial_output(spark, odd):
    from skein.plans.taxi_dataset_job import interrupted_then_rerun

    trips = D.trips_table(spark, odd)
    out = interrupted_then_rerun(spark, trips, new_run_dir(spark, "rerun-test"), 0.1, 0.75)
    again = interrupted_then_rerun(spark, trips, out.folder, 0.1, 0.75)
    first = read_examples(spark, out)
    second = read_examples(spark, again)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_base_query_as_sql_text(spark, odd):
    from skein.plans import taxi_preset as P

    trips = D.trips_table(spark, odd)
    as_sql = P.trips_from_query(spark, trips)
    as_frames = P.trip_base_query(trips)
    assert as_sql.columns == as_frames.columns
    assert as_sql.exceptAll(as_frames).count() == 0 and as_frames.exceptAll(as_sql).count() == 0


def test_resume_equals_uninterrupted(spark, small):
    rows = M.resume_training_after_stop(spark, small).collect()
    assert rows and all(r["resumed"] == r["uninterrupted"] for r in rows)
    assert all(0 <= r["warm_started"] <= 1 for r in rows)


def test_request_scores_ignore_partitioning_and_unseen_values(spark, small):
    from skein.sources.tables import read_table

    requests = read_table(spark, small, "trip_requests")
    straight = M.score_requests(spark, small, requests)
    shuffled = M.score_requests(spark, small, requests.repartition(7, "request_id").sortWithinPartitions("fare"))
    assert straight.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(straight).count() == 0
    # A made-up request whose payment type and company never occur in training.
    unseen = requests.limit(1).withColumn("payment_type", F.lit("Barter")).withColumn("company", F.lit("Nowhere Cabs"))
    row = M.score_requests(spark, small, unseen).collect()[0]
    assert 0 <= row["probability"] <= 1
    copies = M.score_requests(spark, small, requests.unionByName(requests)).groupBy("request_id") \
        .agg(F.countDistinct("probability").alias("n")).where("n > 1").count()
    assert copies == 0
