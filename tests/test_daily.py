"""Statistics saved per day and added up per month; confidence intervals of metrics."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from skein.operators import evaluation as E
from skein.plans import taxi_daily as D, taxi_monitoring as T
from skein.plans import taxi_preset as P
from skein.session import new_run_dir
from skein.sources.stores import read_store
from skein.sources.tables import read_table


def test_months_equal_statistics_over_all_their_rows(spark, odd):
    trips = read_table(spark, odd, "taxi_trips")
    months = P.trip_base_query(trips).withColumn("month", F.date_format(F.timestamp_seconds("trip_start_timestamp"), "yyyy-MM"))
    rows = defaultdict(list)
    for row in months.collect():
        rows[row.month].append(row)
    found = {(str(r.month)[:7], r.feature): r for r in D.monthly_statistics_job(spark, odd).collect()}
    assert len(found) == len(rows) * len(P.FEATURES)
    for (month, feature), r in found.items():
        values = [row[feature] for row in rows[month] if row[feature] is not None]
        assert (r.num_rows, r.num_present) == (len(rows[month]), len(values))
        if feature in P.STRING_FEATURES:
            assert abs(r.unique - len(set(values))) <= 0.05 * len(set(values)) and r.mean is None and r["median"] is None
            continue
        numbers = np.array([v for v in values if not math.isnan(v)], dtype=float)
        assert r.unique is None
        if len(numbers):
            assert (r.min, r.max) == (numbers.min(), numbers.max())
            assert math.isclose(r.mean, numbers.mean(), rel_tol=1e-12)
            assert math.isclose(r.std_dev, numbers.std(), rel_tol=1e-7, abs_tol=1e-6)
            assert r["median"] in numbers
            assert (numbers < r["median"]).mean() <= 0.51 and (numbers <= r["median"]).mean() >= 0.49


def test_late_trips_change_only_their_own_day(spark, odd):
    trips = read_table(spark, odd, "taxi_trips")
    folder = f"{new_run_dir(spark, 'late')}/daily"
    late = date(2019, 3, 5)
    on_time = trips.where(~((F.to_date("trip_start_timestamp") == F.lit(late)) & (F.crc32("unique_key") % 2 == 0)))
    D.save_trip_days(on_time, folder)
    before = {(r.day, r.feature): r for r in read_store(spark, folder).collect()}
    D.save_trip_days(trips, folder, days=[late])
    after = {(r.day, r.feature): r for r in read_store(spark, folder).collect()}
    assert {key[0] for key in after if before.get(key) != after[key]} == {late}
    assert set(before) <= set(after)


def test_constant_large_numbers_have_no_spread(spark):
    from skein.operators.mergeable import mergeable_statistics, merged_statistics

    rows = spark.createDataFrame([(d, 17031839100, "" if d else None) for d in range(3) for _ in range(7)], "day int, tract long, name string")
    saved = mergeable_statistics(rows, ["tract", "name"], "day").withColumn("month", F.lit(1))
    found = {r.feature: r for r in merged_statistics(saved, "month").collect()}
    assert (found["tract"].std_dev, found["tract"].mean, found["tract"]["median"]) == (0.0, 17031839100.0, 17031839100.0)
    assert (found["name"].unique, found["name"].num_present) == (1, 14)


def test_intervals_equal_metrics_computed_without_each_part(spark):
    # Made-up scores: hour 2 has one part only, hour 3 a single label without part 1.
    rng = np.random.default_rng(6)
    rows = [("m", 1, int(y), float(p), int(part)) for y, p, part in zip(rng.integers(0, 2, 200), rng.random(200), rng.integers(0, 5, 200))]
    rows += [("m", 2, 1, 0.9, 4), ("m", 2, 0, 0.2, 4), ("m", 3, 1, 0.7, 0), ("m", 3, 1, 0.6, 2), ("m", 3, 0, 0.6, 1)]
    scored = spark.createDataFrame(rows, "model_name string, hour long, label long, prediction double, part long")
    found = {(r.is_overall, r.hour, r.metric): r for r in E.jackknife_intervals(scored, ["model_name"], "hour", "part").collect()}

    def metrics(df):
        return E.sliced_metrics(E.sliced_summary(df, [], None), []).collect()

    for overall, hour in [(True, None), (False, 1), (False, 2), (False, 3)]:
        of = scored if overall else scored.where(F.col("hour") == hour)
        parts = sorted(r.part for r in of.select("part").distinct().collect())
        without = [metrics(of.where(F.col("part") != part)) for part in parts]
        for name in ("accuracy", "auc"):
            r, value = found[overall, hour, name], metrics(of)[0][name]
            assert math.isclose(r.value, value, abs_tol=1e-12)
            each = [m[0][name] if m else None for m in without]
            if len(parts) < 2 or None in each:
                assert r.low is None and r.high is None
                continue
            error = math.sqrt((len(each) - 1) / len(each) * sum((m - sum(each) / len(each)) ** 2 for m in each))
            assert math.isclose(r.low, value - 1.96 * error, abs_tol=1e-9) and math.isclose(r.high, value + 1.96 * error, abs_tol=1e-9)


def test_stored_intervals_hold_their_value(spark, odd):
    rows = T.metric_confidence_intervals(spark, odd).collect()
    assert {r.metric for r in rows} == {"accuracy", "auc"}
    assert all(r.low is None or r.low <= r.value <= r.high for r in rows)
