"""The caller's own trainer through the model jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor

from skein.operators.trainers import in_fixed_order
from skein.plans.births import births_table
from skein.plans.births_model import births_model_job, run_births_model
from skein.plans.taxi_model import custom_trainer
from skein.session import new_run_dir
from skein.sources.stores import read_store


def test_two_estimators_run_through_the_same_job(spark, small):
    births = births_table(spark, small)
    found = {}
    for trainer, settings in [(LinearRegression, {"maxIter": 20}), (DecisionTreeRegressor, {"maxDepth": 4, "seed": 1})]:
        folder = new_run_dir(spark, "two-trainers")
        rows = {r.split: r for r in run_births_model(births, folder, trainer, settings).collect()}
        assert set(rows) == {"train", "eval", "test"}
        assert all(math.isfinite(r.rmse) and r.example_count for r in rows.values())
        assert rows["train"].rmse < rows["train"].constant_rmse
        # The saved model takes raw records as they come, gaps included.
        model = PipelineModel.load(f"{folder}/model")
        assert model.transform(births).where("prediction is null or isnan(prediction)").count() == 0
        names = {r.name for r in read_store(spark, f"{folder}/metrics").collect()}
        assert names == {"example-count", "constant-rmse", "rmse"}
        found[trainer] = rows
    assert found[LinearRegression]["eval"].constant_rmse == found[DecisionTreeRegressor]["eval"].constant_rmse
    assert found[LinearRegression]["eval"].rmse != found[DecisionTreeRegressor]["eval"].rmse


def test_errors_do_not_depend_on_partitions(spark, odd):
    births = births_table(spark, odd)
    settings = {"numTrees": 5, "maxDepth": 4, "seed": 3}
    results = [sorted(run_births_model(rows, new_run_dir(spark, "placed"), RandomForestRegressor, settings).collect())
               for rows in (births, births.repartition(13, "mother_age").sortWithinPartitions("weight_pounds"))]
    assert results[0] == results[1]


def test_constant_error_and_validity_by_hand(spark):
    # Made-up births: weights 6 and 8 in the train years, 9 later; the others are not valid.
    def birth(year, weight, male, age=30):
        return (year, weight, male, age, 1, 1, 39, 5)

    rows = [birth(1990, 6.0, True), birth(1991, 8.0, None), birth(2006, 9.0, False), birth(2006, math.nan, True),
            birth(2008, 0.0, True), birth(1990, 7.0, True, age=None), birth(1975, 7.0, True)]
    births = spark.createDataFrame(rows, "year long, weight_pounds double, is_male boolean, mother_age long, mother_race long, "
                                         "plurality long, gestation_weeks long, month long")
    found = {r.split: r for r in run_births_model(births, new_run_dir(spark, "hand"), LinearRegression, {"maxIter": 9}).collect()}
    assert {s: (r.example_count, r.constant_rmse) for s, r in found.items()} == {"train": (2, 1.0), "eval": (1, 2.0)}
    assert found["train"].rmse < 1e-3


def test_an_unknown_hyperparameter_is_an_error(spark, small):
    with pytest.raises(TypeError, match="unheard_of"):
        births_model_job(spark, small, LinearRegression, {"unheard_of": 1})


def test_the_taxi_classifier_takes_another_trainer(spark, small):
    forest = custom_trainer(spark, small).collect()
    logistic = custom_trainer(spark, small, LogisticRegression, {"maxIter": 5}).collect()
    assert len(forest) == len(logistic) > 0
    assert all(0 <= r.probability <= 1 and r.label in (0, 1) for r in forest + logistic)
    assert sorted(r.probability for r in forest) != sorted(r.probability for r in logistic)


def test_training_partitions_follow_the_number_of_rows(spark):
    assert in_fixed_order(spark.range(100)).rdd.getNumPartitions() == 8
    assert in_fixed_order(spark.range(200_000)).rdd.getNumPartitions() == 13
