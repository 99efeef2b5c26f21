"""Tests for scoring active players directly from the warehouse tables."""

from datetime import date, datetime

import pytest

from attrition.jobs.active_players import build_cohort_and_active_datasets
from attrition.modelling.model import ChurnModel
from attrition.operators.cohort import build_active_sample
from attrition.plans.common import pack_means_into_arrays
from attrition.plans.sql import load_sql
from attrition.sources.tables import WAREHOUSE_SCHEMAS, Warehouse
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    read_part_files,
    run,
    run_duckdb_sql,
)

DAY = date(2019, 10, 4)


def test_active_sample_includes_only_eligible_players(frame):
    window_start = datetime(2019, 9, 5)
    window_end = datetime(2019, 10, 4, 23, 59)
    logins = [
        (1, window_start),
        (1, window_start),
        (2, window_end),
        (3, datetime(2019, 9, 4, 23, 59)),
        (4, datetime(2019, 10, 5)),
    ]
    logins += [(user_id, window_end) for user_id in (6, 7, 8, 9, None)]
    events = [(user_id, event_ts, "login") for user_id, event_ts in logins] + [
        (5, window_end, "ping")
    ]
    accounts = [(user_id, 1 if user_id == 6 else 1234) for user_id in range(1, 10)]
    levels = [(DAY, user_id, 10) for user_id in range(1, 10) if user_id != 7] + [
        (date(2019, 10, 3), 7, 10),
        (DAY, 8, 101),
    ]
    payments = [(user_id, 10, DAY, 5.0) for user_id in range(1, 9)]
    payments += [(user_id, 10, date(2019, 10, 5), 7.0) for user_id in (1, 9)]
    sample_df = build_active_sample(
        frame("user_id BIGINT, project_id INT", accounts),
        frame("user_id BIGINT, event_ts TIMESTAMP_NTZ, event_type STRING", events),
        frame(WAREHOUSE_SCHEMAS["level_snapshots"], levels),
        frame(WAREHOUSE_SCHEMAS["payment_log"], payments),
        DAY,
    )
    assert_rows_equal(sample_df, [(1, DAY, 10, 5.0), (2, DAY, 10, 5.0)])


def test_shared_rollups_do_not_change_training_dataset(spark, awkward_dir):
    training_df, active_df = build_cohort_and_active_datasets(
        Warehouse.from_folder(spark, awkward_dir), DAY
    )
    expected_sql = f"SELECT * EXCLUDE (reg_country_name, means_less) FROM ({load_sql('warehouse_to_dataset')})"
    assert_tables_equal(
        pack_means_into_arrays(training_df).toArrow(),
        run_duckdb_sql(expected_sql, awkward_dir),
    )
    assert active_df.dtypes == training_df.drop("is_churned").dtypes


def test_rejects_scoring_day_before_data_window(spark, tiny_dir):
    with pytest.raises(ValueError, match="before the data window"):
        build_cohort_and_active_datasets(
            Warehouse.from_folder(spark, tiny_dir), date(2018, 12, 31)
        )


def test_active_command_applies_scoring_day_and_level_range(spark, small_dir, tmp_path):
    cli_args = [
        "--as-of",
        "2019-10-31",
        "--scoring-day",
        DAY,
        "--levels",
        5,
        60,
        "--n-estimators",
        2,
    ]
    run(spark, "active", small_dir, tmp_path, *cli_args)
    expected_ids = run_duckdb_sql(
        f"FROM ({load_sql('active_players')}) WHERE level BETWEEN 5 AND 60", small_dir
    )["user_id"]
    for name in ("classes", "probabilities"):
        assert sorted(
            read_part_files(tmp_path / "predictions" / name, ",").user_id
        ) == sorted(expected_ids.to_pylist())
    assert len(ChurnModel.load(spark, str(tmp_path / "model")).features) == 73
