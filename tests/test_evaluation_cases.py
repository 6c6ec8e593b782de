"""Evaluation metrics on fixed scores built here, independent of any training."""

from __future__ import annotations

from skein.operators import evaluation as E
from skein.plans.taxi_evaluation import crossed_metrics, crossed_slice_metrics


def summary_of(spark, rows, slice_column=None):
    df = spark.createDataFrame(rows, "hour long, label long, prediction double")
    s = E.score_summary(df, ["hour"] if slice_column else [], "label", "prediction")
    return E.with_overall(s, [], slice_column)


def test_roc_auc_example(spark):
    s = summary_of(spark, [(0, 0, 0.1), (0, 0, 0.4), (0, 1, 0.35), (0, 1, 0.8)])
    row = E.auc_metrics(s, ["is_overall"]).collect()[0]
    assert abs(row["auc"] - 0.75) < 1e-12


def test_one_class_slice_has_no_roc(spark):
    s = summary_of(spark, [(1, 0, 0.2), (1, 0, 0.7), (2, 1, 0.9), (2, 0, 0.1)], "hour")
    rows = {(r["is_overall"], r["hour"]): r for r in E.auc_metrics(s, ["is_overall", "hour"]).collect()}
    assert rows[(False, 1)]["auc"] is None and rows[(False, 1)]["auc_precision_recall"] is None
    assert rows[(True, None)]["auc"] is not None


def test_threshold_equal_to_score_is_negative(spark):
    s = summary_of(spark, [(0, 1, 0.5), (0, 0, 0.25)])
    curve = {r["k"]: r for r in E.threshold_curves(s, ["is_overall"]).collect()}
    assert curve[5000]["tp"] == 0 and curve[4999]["tp"] == 1
    assert curve[2500]["fp"] == 0 and curve[2499]["fp"] == 1
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == 2 for r in curve.values())


def test_calibration_buckets_and_counts(spark):
    s = summary_of(spark, [(0, 1, -0.1), (0, 0, 0.0), (0, 1, 0.99995), (0, 0, 1.0), (3, 1, 0.5)], "hour")
    rows = E.calibration_histogram(s, ["is_overall", "hour"]).where("is_overall").collect()
    buckets = {r["bucket"]: r["example_count"] for r in rows}
    assert buckets == {0: 1, 1: 1, 10000: 1, 10001: 1, 5001: 1}


def test_metric_names():
    assert E.metric_name("auc_precision_recall") == "auc-precision-recall"
    assert E.metric_name("Accuracy Baseline/2") == "accuracy-baseline-2"


def test_crossed_slices_leave_out_missing_values(spark):
    rows = [("m", 1, "Cash", 1, 0.9), ("m", 1, "Cash", 0, 0.2), ("m", 2, "Cash", 0, 0.7), ("m", None, "cash", 1, 0.6), ("m", 1, None, 1, 0.8)]
    scored = spark.createDataFrame(rows, "model_name string, hour long, paid string, label long, prediction double")
    got = {(r.slice_columns, r.hour, r.paid): (r.example_count, r.accuracy, r.auc)
           for r in crossed_metrics(scored, [["paid"], ["hour", "paid"]]).collect()}
    assert got == {("paid", None, "Cash"): (3, 2 / 3, 1.0), ("paid", None, "cash"): (1, 1.0, None),
                   ("hour,paid", 1, "Cash"): (2, 1.0, 1.0), ("hour,paid", 2, "Cash"): (1, 0.0, None)}


def test_crossed_slices_of_trips_add_up(spark, small):
    totals: dict = {}
    for r in crossed_slice_metrics(spark, small).collect():
        key = (r.model_name, r.payment_type)
        totals[key] = totals.get(key, 0) + (r.example_count if r.trip_start_hour is None else -r.example_count)
    assert totals and not any(totals.values())
