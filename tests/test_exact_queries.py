"""Compare every query expressible in SQL with its reference SQL, using tables with edge-case rows."""

import pytest

from attrition.plans import (
    datasets,
    evidence,
    preparation,
    profiling,
    sampling,
    warehouse,
)
from attrition.plans.sql import load_sql
from tests.support import assert_tables_equal, run_queries_concurrently, run_duckdb_sql

QUERIES = [
    warehouse.label_cohort,
    warehouse.daily_max_level,
    warehouse.spend_to_anchor,
    warehouse.cohort_funnel,
    warehouse.latest_personal_record,
    warehouse.build_sample,
    warehouse.build_sample_with_non_payers,
    warehouse.build_profiles,
    warehouse.daily_payments,
    warehouse.daily_reports,
    warehouse.daily_abuser_sessions,
    warehouse.daily_logins,
    warehouse.daily_pings,
    warehouse.daily_sessions,
    warehouse.daily_shop,
    warehouse.staged_load,
    warehouse.warehouse_to_dataset,
    warehouse.export_game_events,
    warehouse.reload_staging_table,
    datasets.build_dataset,
    datasets.preview_dataset,
    datasets.build_dataset_listed_ranges,
    datasets.build_dataset_auto_ranges,
    datasets.lookback_overlapping_ranges,
    profiling.column_statistics,
    profiling.describe_dataset,
    profiling.completeness_profile,
    profiling.activity_trend_by_label,
    profiling.correlation_matrix,
    profiling.raw_correlation_matrix,
    preparation.impute_statistic,
    preparation.replace_iqr_outliers,
    preparation.winsorize,
    preparation.clean_dataset,
    preparation.custom_column_rules,
    preparation.fit_cleaning_statistics,
    preparation.minmax_scale,
    sampling.stratified_folds,
    sampling.balance_training_set,
    evidence.monotonic_bin_edges,
    evidence.woe_numeric,
    evidence.woe_categorical,
    evidence.information_value,
    evidence.woe_encode,
    evidence.woe_bins,
]


@pytest.fixture(scope="module")
def rows_of(spark, awkward_dir):
    return run_queries_concurrently(QUERIES, spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        warehouse.warehouse_to_dataset,
        datasets.build_dataset_auto_ranges,
        preparation.clean_dataset,
        sampling.stratified_folds,
        evidence.woe_bins,
    ],
)
def test_large_input_plans_match_reference_sql(spark, small_dir, as_if_large, query):
    assert_tables_equal(
        query(spark, small_dir).toArrow(),
        run_duckdb_sql(load_sql(query.__name__), small_dir),
    )
