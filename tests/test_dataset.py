"""Tests for cohorts, profiles, lookback means and the wide dataset, using handwritten rows."""

from datetime import date, datetime

import pytest

from attrition.functions.dates import Period
from attrition.operators.cohort import CohortRules, build_sample, label_cohort
from attrition.operators.dataset import StaticRows, build_dataset
from attrition.operators.lookback import (
    LookbackAggregator,
    ranges_from_bounds,
    build_period_ranges,
    build_regular_ranges,
)
from attrition.operators.profiles import build_profiles
from attrition.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, get_executed_plan

SAMPLE_SCHEMA = "user_id STRING, login_last_dt STRING"


def make_account_row(
    user_id: int, first_login: str, last_login: str, project: int = 1234
) -> tuple:
    return (
        user_id,
        project,
        None,
        None,
        *map(datetime.fromisoformat, (first_login, last_login)),
        None,
        None,
    )


def test_cohort_boundaries(frame):
    accounts = [
        make_account_row(1, "2019-01-01", "2019-09-01"),
        make_account_row(2, "2019-01-01", "2019-10-01"),
        make_account_row(0, "2019-01-01", "2019-11-01"),
        make_account_row(4, "2019-08-02", "2019-12-01"),
        make_account_row(5, "2019-01-01", "2019-10-31"),
        make_account_row(6, "2019-01-01", "2019-09-01", project=1),
    ]
    cohort_df = label_cohort(frame(SCHEMAS["accounts"], accounts))
    assert_rows_equal(cohort_df, [(1, 1, date(2019, 9, 1)), (0, 0, date(2019, 9, 20))])


@pytest.mark.parametrize(
    ("require_payment", "spend"), [(True, {1: 3.0}), (False, {1: 3.0, 2: 0.0})]
)
def test_build_sample_applies_cohort_rules(frame, require_payment, spend):
    day = date(2020, 1, 5)
    accounts_df = frame(
        SCHEMAS["accounts"],
        [
            make_account_row(user_id, "2019-01-01", "2020-01-05")
            for user_id in (1, 2, 3, 4)
        ],
    )
    levels_df = frame(
        SCHEMAS["level_snapshots"],
        [(day, 1, 9), (day, 1, 10), (day, 2, 10), (day, 3, 10), (day, 3, 21)],
    )
    payments_df = frame(
        SCHEMAS["payment_log"],
        [(1, 10, day, 3.0), (2, 10, date(2020, 1, 6), 5.0), (3, 10, day, 1.0)],
    )
    rules = CohortRules(
        Period(date(2020, 1, 1), date(2020, 2, 1)),
        10,
        20,
        require_payment=require_payment,
    )
    sample_df = build_sample(accounts_df, levels_df, payments_df, rules)
    assert_rows_equal(
        sample_df, [(user_id, 1, day, 10, amount) for user_id, amount in spend.items()]
    )


@pytest.mark.parametrize("unknown_phone_counts", [True, False])
def test_builds_profile_for_player_without_personal_data(frame, unknown_phone_counts):
    profiles_df = build_profiles(
        frame("user_id STRING", [("1",)]),
        frame(SCHEMAS["accounts"], [make_account_row(1, "2019-01-01", "2019-09-01")]),
        frame(SCHEMAS["personal_data"], []),
        date(2019, 12, 1),
        unknown_phone_counts=unknown_phone_counts,
    )
    assert_rows_equal(
        profiles_df, [(1, None, None, None, -1, -1, 0, int(unknown_phone_counts))]
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_lookback_buckets_by_days_before_anchor_date(frame, settings, broadcast_limit):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    values = [
        ("10-01", 5),
        ("09-30", 10),
        ("9-30", 10),
        ("09-24", 25),
        ("09-24", None),
        ("09-23", 30),
        ("09-03", 40),
    ]
    values += [("09-02", 50), ("09-31", 99), ("09-15", float("nan"))]
    rows = [("a", f"2019-{day}", value) for day, value in values]
    log_df = frame(
        "user_id STRING, log_dt STRING, x DOUBLE",
        [*rows, ("stranger", "2019-09-30", 1)],
    )
    aggregator = LookbackAggregator(frame(SAMPLE_SCHEMA, [("a", "2019-09-30")]))
    assert aggregator.means(log_df).columns == [
        "user_id",
        "x_less",
        "x_1",
        "x_2",
        "x_3",
        "x_4",
        "x_more",
    ]
    assert_rows_equal(
        aggregator.means(log_df), [("a", 5.0, 15.0, 30.0, None, 40.0, 50.0)]
    )
    assert_rows_equal(
        aggregator.totals(log_df).select("x_1_sum", "x_1_count"), [(45.0, 3)]
    )


def test_range_builders():
    def get_bounds(ranges):
        return [(day_range.first, day_range.last) for day_range in ranges]

    start_date = date(2019, 9, 1)
    assert get_bounds(build_period_ranges(start_date, date(2019, 9, 30))) == [
        (1, 8),
        (9, 16),
        (17, 24),
        (25, 32),
    ]
    assert get_bounds(build_period_ranges(start_date, date(2019, 9, 8))) == [
        (1, 3),
        (4, 6),
        (7, 9),
    ]
    assert get_bounds(build_regular_ranges(3, 2)) == [
        (None, 0),
        (1, 3),
        (4, 6),
        (7, None),
    ]
    with pytest.raises(ValueError, match="too short"):
        build_period_ranges(start_date, date(2019, 9, 3))
    with pytest.raises(ValueError, match="at least one range"):
        ranges_from_bounds([(7, 1)])


@pytest.mark.parametrize(
    ("static_rows", "expected"),
    [
        (StaticRows.FIRST, [("a", None), ("b", None)]),
        (StaticRows.EVERY, [("a", 1, None), ("a", 2, 30), ("b", None, None)]),
        (StaticRows.MATCHED, [("a", 1, None), ("a", 2, 30)]),
    ],
)
def test_static_source_join_follows_row_policy(frame, static_rows, expected):
    sample_df = frame(SAMPLE_SCHEMA, [("a", "2019-09-30"), ("b", "2019-09-30")])
    profiles_df = frame(
        "line_no INT, user_id STRING, age INT",
        [(2, "a", 30), (1, "a", None), (3, "c", 5)],
    )
    assert_rows_equal(
        build_dataset(sample_df, {"profiles": profiles_df}, static_rows=static_rows),
        expected,
    )


def test_rejects_duplicate_measure_across_sources(frame):
    log_df = frame("user_id STRING, log_dt DATE, kd DOUBLE", [])
    with pytest.raises(ValueError, match="kd_1"):
        build_dataset(frame(SAMPLE_SCHEMA, []), {"one": log_df, "other": log_df})


def test_bounded_ranges_parse_each_date_once(spark, as_if_large):
    sample_df = spark.range(2).selectExpr(
        "id AS user_id", "if(id = 0, '2019-09-02', string(id)) AS login_last_dt"
    )
    log_df = spark.range(8).selectExpr(
        "id div 4 AS user_id", "concat('2019-09-', id % 4) AS log_dt", "id AS x"
    )
    means_df = LookbackAggregator(
        sample_df.localCheckpoint(), ranges_from_bounds([(1, 7)])
    ).means(log_df.localCheckpoint())
    assert get_executed_plan(means_df).count("RLIKE") == 2
    assert_rows_equal(means_df, [(0, 1.5)])
