"""Physical plans: expression queries stay on the JVM, scans read only the columns they need."""

from __future__ import annotations

import pytest

from skein.plans import births, taxi_dataset as D, taxi_evaluation as V, taxi_profile as TP

JVM_ONLY = [D.big_tip_share_by_hour, D.trip_base_query_report, D.hash_split_trips, D.sample_rate_comparison,
            TP.profile_presence, TP.profile_strings, V.binary_metrics, births.stringify_births,
            births.births_csv_export_full]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_evaluation(spark, small, query):
    text = plan_text(query(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_columns(spark, small):
    text = plan_text(D.big_tip_share_by_hour(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "taxi_id" not in scan and "unique_key" in scan and "tips" in scan
