"""Fitted transforms on small rows built here: fill first, fit once, apply without refitting."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from skein.operators.features import BucketModel, QuantileBucketizer, TopKVocabulary, ZScoreScaler
from skein.operators.profile import equal_width_histogram, numeric_summary
from skein.session import new_run_dir


def test_z_scores_fill_before_fit(spark):
    df = spark.createDataFrame([(None,), (2.0,), (4.0,)], "x double")
    model = ZScoreScaler(inputCols=["x"]).fit(df)
    got = [r[0] for r in model.transform(df).select("x_xf").collect()]
    assert [round(v, 6) for v in got] == [-1.224745, 0.0, 1.224745]
    constant = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r[0] for r in ZScoreScaler(inputCols=["x"]).fit(constant).transform(constant).select("x_xf").collect()] \
        == [0.0, 0.0]


def test_vocabulary_top_k_ties_and_spare_ids(spark):
    # Made-up tokens for the test.
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,), ("line\nbreak",)], "t string")
    model = TopKVocabulary(inputCols=["t"], topK=2, numOovBuckets=10).fit(df)
    assert model.getOrDefault(model.vocabularies) == [["a", "c"]]
    ids = {r["t"]: r["t_xf"] for r in model.transform(df).collect()}
    assert ids["a"] == 0 and ids["c"] == 1
    assert 2 <= ids["b"] < 12 and 2 <= ids[None] < 12
    again = {r["t"]: r["t_xf"] for r in model.transform(spark.createDataFrame([("b",), ("",)], "t string")).collect()}
    assert again["b"] == ids["b"] and again[""] == ids[None]


def test_buckets_are_left_closed(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    model = BucketModel(inputCols=["x"], boundaries=[[0.0, 1.0]])
    assert [r[0] for r in model.transform(df).select("x_xf").collect()] == [0, 1, 2]


def test_boundaries_collapse_when_values_repeat(spark):
    values = [None] * 30 + [float(i) for i in range(70)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    model = QuantileBucketizer(inputCols=["x"], numBuckets=10).fit(df)
    cuts = model.getOrDefault(model.boundaries)[0]
    assert cuts[0] == 0.0 and len(cuts) == len(set(cuts)) == 7
    assert cuts == sorted(cuts)


def test_saved_pipeline_applies_unchanged(spark):
    df = spark.createDataFrame([(1.0, "x"), (3.0, "y"), (None, None)], "v double, s string")
    model = Pipeline(stages=[ZScoreScaler(inputCols=["v"]), TopKVocabulary(inputCols=["s"], topK=5),
                             QuantileBucketizer(inputCols=["v"], outputCols=["v_bucket"])]).fit(df)
    path = new_run_dir(spark, "pipeline-test")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(df).select("v_xf", "s_xf", "v_bucket").collect()
    b = loaded.transform(df).select("v_xf", "s_xf", "v_bucket").collect()
    assert a == b


def test_histogram_counts_add_up(spark, odd):
    from skein.plans import taxi_preset as P
    from skein.plans.taxi_dataset import trips_table

    base = P.trip_base_query(trips_table(spark, odd))
    hist = equal_width_histogram(base, P.NUMERIC_FEATURES).groupBy("feature").agg(F.sum("count").alias("n"))
    counts = {r["feature"]: r["num_values"] for r in numeric_summary(base, P.NUMERIC_FEATURES).collect()}
    for r in hist.collect():
        assert r["n"] == counts[r["feature"]]


def test_calibration_adds_up_to_slices(spark, small):
    from skein.plans import taxi_evaluation as V

    cal = V.calibration_histogram(spark, small).groupBy("model_name", "is_overall", "trip_start_hour") \
        .agg(F.sum("example_count").alias("n"))
    metrics = V.sliced_metrics_by_hour(spark, small)
    by_slice = {(r["model_name"], r["is_overall"], r["trip_start_hour"]): r["n"] for r in cal.collect()}
    for r in metrics.collect():
        assert by_slice[(r["model_name"], r["is_overall"], r["trip_start_hour"])] == r["example_count"]
    hourly = {}
    for (model, overall, _hour), n in by_slice.items():
        if not overall:
            hourly[model] = hourly.get(model, 0) + n
    for (model, overall, _hour), n in by_slice.items():
        if overall:
            assert hourly[model] == n
