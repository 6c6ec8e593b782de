"""Queries against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

import oracle
from conftest import tables_dir
from skein.plans import births, orders, taxi_daily, taxi_dataset as D, taxi_dataset_job as J, taxi_evaluation as V
from skein.plans import taxi_profile as TP, taxi_records as R, taxi_transform as X
from skein.streaming import taxi as S

CASES = [
    (D.big_tip_share_by_hour, D.BIG_TIP_SHARE_BY_HOUR_SQL),
    (D.trip_base_query_report, D.TRIP_BASE_QUERY_SQL),
    (D.trip_date_parts_report, D.TRIP_DATE_PARTS_SQL),
    (D.trip_epoch_seconds_report, D.TRIP_EPOCH_SECONDS_SQL),
    (D.selection_chance_report, D.SELECTION_CHANCE_SQL),
    (D.hash_sample_trips, D.HASH_SAMPLE_TRIPS_SQL),
    (D.hash_split_trips, D.HASH_SPLIT_TRIPS_SQL),
    (D.shuffle_examples, D.SHUFFLE_EXAMPLES_SQL),
    (D.big_tip_label_report, D.BIG_TIP_LABEL_SQL),
    (D.fill_missing_categories, D.FILL_MISSING_CATEGORIES_SQL),
    (D.identity_bucket_ids, D.IDENTITY_BUCKET_IDS_SQL),
    (D.sample_rate_comparison, D.SAMPLE_RATE_COMPARISON_SQL),
    (J.taxi_dataset_job, J.TAXI_DATASET_JOB_SQL),
    (J.rebuild_dataset_after_stop, J.TAXI_DATASET_JOB_SQL),
    (R.export_trip_records, J.TAXI_DATASET_JOB_SQL),
    (S.stream_split_arriving_trips, D.HASH_SPLIT_TRIPS_SQL),
    (J.split_statistics_job, J.SPLIT_STATISTICS_JOB_SQL),
    (J.infer_feature_schema, J.INFER_FEATURE_SCHEMA_SQL),
    (J.infer_string_domains, J.INFER_STRING_DOMAINS_SQL),
    (J.conform_eval_to_train_schema, J.CONFORM_EVAL_TO_TRAIN_SCHEMA_SQL),
    (J.conform_requests_to_schema, J.CONFORM_REQUESTS_TO_SCHEMA_SQL),
    (X.analyze_job, X.ANALYZE_JOB_SQL),
    (TP.profile_presence, TP.PROFILE_PRESENCE_SQL),
    (S.stream_profile_presence, TP.PROFILE_PRESENCE_SQL),
    (TP.profile_numeric, TP.PROFILE_NUMERIC_SQL),
    (TP.equal_width_histogram, TP.EQUAL_WIDTH_HISTOGRAM_SQL),
    (TP.quantile_histogram, TP.QUANTILE_HISTOGRAM_SQL),
    (TP.profile_strings, TP.PROFILE_STRINGS_SQL),
    (TP.top_values, TP.TOP_VALUES_SQL),
    (TP.profile_valency, TP.PROFILE_VALENCY_SQL),
    (X.fit_z_scores, X.FIT_Z_SCORES_SQL),
    (X.apply_z_scores, X.APPLY_Z_SCORES_SQL),
    (X.fit_vocabularies, X.FIT_VOCABULARIES_SQL),
    (X.fit_quantile_boundaries, X.FIT_QUANTILE_BOUNDARIES_SQL),
    (X.apply_buckets, X.APPLY_BUCKETS_SQL),
    (V.binary_metrics, V.BINARY_METRICS_SQL),
    (V.roc_auc, V.ROC_AUC_SQL),
    (V.pr_auc, V.PR_AUC_SQL),
    (V.sliced_metrics_by_hour, V.SLICED_METRICS_BY_HOUR_SQL),
    (V.threshold_curves, V.THRESHOLD_CURVES_SQL),
    (V.calibration_histogram, V.CALIBRATION_HISTOGRAM_SQL),
    (V.select_stored_slice, V.SELECT_STORED_SLICE_SQL),
    (V.export_named_metrics, V.EXPORT_NAMED_METRICS_SQL),
    (births.filter_valid_births, births.FILTER_VALID_BIRTHS_SQL),
    (births.year_range_split_births, births.YEAR_RANGE_SPLIT_BIRTHS_SQL),
    (births.decode_mother_race, births.DECODE_MOTHER_RACE_SQL),
    (births.gestation_histogram, births.GESTATION_HISTOGRAM_SQL),
    (births.custom_row_function, births.CUSTOM_ROW_FUNCTION_SQL),
    (S.stream_sliced_metrics, V.SLICE_MEANS_SQL),
    (taxi_daily.tip_history_job, taxi_daily.TIP_HISTORY_JOB_SQL),
    (orders.order_dataset_job, orders.ORDER_DATASET_JOB_SQL),
    (orders.list_feature_statistics, orders.LIST_FEATURE_STATISTICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = tables_dir(scale)
    ok, why = oracle.compare(query(spark, folder), oracle.duck(folder), sql)
    assert ok, why
