"""Tests for the daily rollups, using synthetic events and hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from attrition.operators import rollups
from attrition.sources.tables import SCHEMAS
from tests.support import assert_rows_equal

DAY, NEXT_DAY = date(2019, 9, 1), date(2019, 9, 2)
LATE = datetime(2019, 9, 1, 23, 59, 59, 999999)
MIDNIGHT = datetime(2019, 9, 2)


@pytest.fixture
def events(frame):
    """Return a factory for duplicated, late-arriving events that default to player 1 at the end of `DAY`."""

    def build_events(event_type: str, *overrides: dict):
        defaults = {
            "user_id": 1,
            "event_ts": LATE,
            "received_ts": datetime(2019, 9, 9),
            "event_type": event_type,
        }
        rows = [
            defaults | {"event_id": event_id} | override
            for event_id, override in enumerate([*overrides, {"user_id": None}])
        ]
        columns = StructType.fromDDL(SCHEMAS["game_events"]).names
        return frame(
            SCHEMAS["game_events"], [list(map(row.get, columns)) for row in rows * 2]
        )

    return build_events


def test_login_rollup(events):
    overrides = [
        {"end_reason": reason} for reason in ("disconnect", "Disconnect", "idle", None)
    ]
    logins_df = events(
        "login",
        *overrides,
        {"event_ts": MIDNIGHT},
        {"event_type": "tutorial", "end_reason": "disconnect"}
    )
    assert_rows_equal(
        rollups.aggregate_daily_activity(logins_df, rollups.LOGIN_ROLLUP),
        [(DAY, 1, 1, 4), (NEXT_DAY, 1, 0, 1)],
    )


def test_ping_rollup(events):
    overrides = [
        {"server_pings": pings}
        for pings in ([40, -1, None, 30], [0, 90], [-1], [], None)
    ]
    pings_df = events("ping", *overrides, {"user_id": 2, "server_pings": [-5]})
    assert_rows_equal(
        rollups.aggregate_daily_activity(pings_df, rollups.PING_ROLLUP),
        [(DAY, 1, 15.0), (DAY, 2, None)],
    )


def test_session_rollup(events):
    matches_df = events(
        "match",
        {"outcome": "win", "kills": 9, "deaths": 1, "duration_s": 600},
        {"outcome": "left", "kills": 1, "deaths": 3, "duration_s": 60},
        {"outcome": "win"},
        {},
        {"user_id": 2, "outcome": "draw", "kills": 5, "deaths": 0},
    )
    expected = [(DAY, 1, 2.5, 0.5, 0.25, 660.0), (DAY, 2, None, 0.0, 0.0, 0.0)]
    assert_rows_equal(
        rollups.aggregate_daily_activity(matches_df, rollups.SESSION_ROLLUP), expected
    )


def test_report_rollup_counts_by_reporter(events):
    reports_df = events(
        "report",
        {"target_user_id": 2},
        {"target_user_id": 2},
        {"user_id": 3, "target_user_id": 1},
    )
    assert_rows_equal(
        rollups.aggregate_daily_activity(reports_df, rollups.REPORT_ROLLUP),
        [(DAY, 1, 2), (DAY, 3, 1)],
    )


def test_purchase_rollup(events):
    purchases = [
        ("silver", 100),
        ("silver", -30),
        ("gold", 4),
        ("gold", None),
        ("token", 9),
    ]
    purchases_df = events(
        "purchase",
        *[{"currency": currency, "amount": amount} for currency, amount in purchases],
        {"user_id": 2}
    )
    assert_rows_equal(
        rollups.aggregate_daily_activity(purchases_df, rollups.PURCHASE_ROLLUP),
        [(DAY, 1, 70.0, 4), (DAY, 2, 0.0, 0)],
    )


def test_payment_rollup(frame):
    rows = [
        (1, 10, DAY, 2.5),
        (1, 10, DAY, 2.5),
        (1, 30, DAY, -1.0),
        (1, 40, DAY, 9.0),
        (2, 20, DAY, None),
    ]
    assert_rows_equal(
        rollups.aggregate_daily_payments(frame(SCHEMAS["payment_log"], rows)),
        [(DAY, 1, 4.0, 3), (DAY, 2, 0.0, 1)],
    )


def test_abuser_session_rollup(events):
    # Players 2 and 3 are reported by other players; player 4 is only self-reported.
    participants = [
        (10, 1),
        (10, 1),
        (10, 2),
        (11, 1),
        (11, 2),
        (11, 3),
        (12, 1),
        (12, 4),
        (13, 3),
    ]
    reports = [
        {"event_type": "report", "user_id": reporter_id, "target_user_id": target_id}
        for reporter_id, target_id in [(1, 2), (5, 3), (4, 4)]
    ]
    events_df = events(
        "match",
        *[
            {"match_id": match_id, "user_id": user_id}
            for match_id, user_id in participants
        ],
        *reports
    )
    assert_rows_equal(
        rollups.aggregate_daily_abuser_sessions(events_df),
        [(DAY, 1, 2), (DAY, 2, 1), (DAY, 3, 1)],
    )
