"""Queries around the classifier and the sketched profiles, by what must hold for their results."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators.sampling import EVAL, TRAIN, training_batches, with_position
from skein.plans import births, taxi_model as M, taxi_profile as TP, taxi_transform as X
from skein.plans import taxi_preset as P
from skein.plans.taxi_dataset import trips_table
from skein.plans.taxi_dataset_job import dataset_for, read_examples
from skein.sources.tables import read_table


def _near(values: list[float], value: float, share: float) -> bool:
    """Whether some rank of ``value`` in the sorted values lies within 1% of ``share``."""
    low, high, n = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value), len(values)
    return low <= high and low <= share * n + 0.01 * n + 1 and high >= share * n - 0.01 * n - 1


@pytest.fixture(scope="module")
def numbers(spark, odd):
    rows = P.trip_base_query(trips_table(spark, odd)).select(*[F.col(c).cast("double").alias(c) for c in P.NUMERIC_FEATURES]).collect()
    return {c: sorted(r[c] for r in rows if r[c] is not None and not math.isnan(r[c])) for c in P.NUMERIC_FEATURES}


def test_sketched_medians_and_edges_are_near_their_ranks(spark, odd, numbers):
    for r in TP.approx_numeric_median(spark, odd).collect():
        values = numbers[r.feature]
        assert r.num_values == len(values) and math.isclose(r.mean, math.fsum(values) / len(values), rel_tol=1e-9)
        assert _near(values, r["median"], 0.5)
    edges = TP.approx_quantile_histogram(spark, odd).collect()
    assert len(edges) == 11 * len(numbers)
    for r in edges:
        values = numbers[r.feature]
        assert r.value == (values[0] if r.edge == 0 else values[-1]) if r.edge in (0, 10) else _near(values, r.value, r.edge / 10)


def test_sketched_boundaries_are_near_the_exact_ones(spark, odd):
    train = X.raw_split(spark, odd, TRAIN).collect()
    found = {}
    for r in X.approx_quantile_boundaries(spark, odd).collect():
        found.setdefault(r.feature, []).append(r.boundary)
    for feature in P.BUCKET_FEATURES:
        values = sorted(0.0 if r[feature] is None or math.isnan(r[feature]) else r[feature] for r in train)
        assert all(any(_near(values, b, k / 10) for b in found[feature]) for k in range(1, 10))


def test_vocabulary_ids_follow_the_train_vocabulary(spark, odd):
    known = {(r.feature, r.token): r.id for r in X.fit_vocabularies(spark, odd).select("feature", "token", "id").collect()}
    rows = {r.unique_key: r for r in X.raw_split(spark, odd, EVAL).collect()}
    ids = {}
    for r in X.apply_vocabularies(spark, odd).collect():
        for feature in P.VOCAB_FEATURES:
            token, found = rows[r.unique_key][feature] or "", r[f"{feature}_xf"]
            size = sum(1 for f, _ in known if f == feature)
            assert found == known[feature, token] if (feature, token) in known else size <= found < size + 10
            assert ids.setdefault((feature, token), found) == found


def test_births_sample_holds_valid_records_unchanged(spark, odd):
    sample = Counter(tuple(r) for r in births.births_exploration_sample(spark, odd).collect())
    valid = Counter(tuple(r) for r in births.filter_valid_births(spark, odd).select(*births.MODEL_COLUMNS).collect())
    assert sum(sample.values()) == min(100, sum(valid.values())) and not sample - valid


def test_model_outputs_agree_with_each_other(spark, small):
    inputs = M.assemble_model_inputs(spark, small).collect()
    assert len(inputs) == read_examples(spark, dataset_for(spark, small), TRAIN).count()
    assert all(len(r.dense) == 3 and len(r.indices) == 9 and r.indices == sorted(r.indices) and r.indices[-1] < 2127 for r in inputs)
    scored = M.score_for_evaluation(spark, small).collect()
    overall = [r for r in M.model_analysis_job(spark, small).collect() if r.is_overall][0]
    assert overall.example_count == len(scored) == read_examples(spark, dataset_for(spark, small), EVAL).count()
    assert math.isclose(overall.label_mean, sum(r.label for r in scored) / len(scored))
    metrics = {r.name: r.value for r in M.trainer_job(spark, small).collect()}
    assert set(metrics) == {"accuracy", "auc", "auc-precision-recall"}
    assert math.isclose(metrics["auc"], overall.auc, abs_tol=1e-9)
    requests = M.score_trip_requests(spark, small).collect()
    assert len(requests) == read_table(spark, small, "trip_requests").count() and all(0 <= r.probability <= 1 for r in requests)


def test_custom_recipe_uses_train_statistics(spark, small):
    rows = M.custom_preprocessing(spark, small).collect()
    train = X.raw_split(spark, small, TRAIN).selectExpr("coalesce(nanvl(trip_seconds, 0), 0) AS s").selectExpr("ln(1 + greatest(s, 0)) AS s")
    mean, std = train.agg(F.avg("s"), F.stddev_pop("s")).first()
    assert rows and all(math.isclose(r.log_seconds_xf, (r.log_seconds - mean) / std, abs_tol=1e-5) for r in rows)


def test_positions_and_batches_cover_all_rows_in_every_epoch(spark):
    rows = spark.range(1003).withColumn("label", F.col("id") % 2)
    numbered = with_position(rows.repartition(7), ["label", "id"]).collect()
    assert [r.position for r in sorted(numbered, key=lambda r: (r.label, r.id))] == list(range(1003))
    batches = training_batches(rows, ["id"], batch_size=40, epochs=3, seed=1).collect()
    orders = []
    for epoch in range(3):
        own = sorted((r.batch, r.position, r.features.id) for r in batches if r.epoch == epoch)
        assert [(b, p) for b, p, _ in own] == [(i // 40, i % 40) for i in range(1003)]
        orders.append([i for _, _, i in own])
        assert sorted(orders[-1]) == list(range(1003)) != orders[-1]
    assert orders[0] != orders[1] != orders[2]
    again = training_batches(rows.repartition(3), ["id"], batch_size=40, epochs=3, seed=1).collect()
    assert sorted(batches) == sorted(again)


def test_mixing_up_moves_each_value_once(spark):
    rows = spark.range(50).selectExpr("id AS a", "id * 2 AS b", "if(id % 3 = 0, null, 'x') AS c", "id AS own")
    found = M.mixed_up(rows, ["a", "b", "c"], seed=1).collect()
    assert Counter(r.mixed for r in found) == {"a": 50, "b": 50, "c": 50}
    for name, others in [("a", ["b"]), ("b", ["a"])]:
        mixed = [r for r in found if r.mixed == name]
        assert Counter(r[name] for r in mixed) == Counter(r[name] for r in rows.collect())
        assert all(r.own * {"a": 1, "b": 2}[o] == r[o] for r in mixed for o in others)
        assert sum(r[name] != r.own * {"a": 1, "b": 2}[name] for r in mixed) > 40


def test_unused_features_do_not_matter(spark, small):
    rows = {r.feature: r for r in M.feature_importance_job(spark, small).collect()}
    assert len(rows) == 17 and len({r.auc for r in rows.values()}) == 1
    unused = ["trip_start_timestamp", "pickup_census_tract", "dropoff_census_tract", "pickup_community_area", "dropoff_community_area"]
    assert all(rows[c].shuffled_auc == rows[c].auc for c in unused)
    assert rows["payment_type"].shuffled_auc != rows["payment_type"].auc
