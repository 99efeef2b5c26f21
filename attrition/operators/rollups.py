"""Roll up payments and game events to one row per player and day.

Events are first deduplicated by id. That shuffle is balanced regardless of per-player skew, and
the subsequent rollup partially aggregates each player's rows before the next shuffle.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from attrition.columns import LOG_DATE_COL, USER_ID_COL
from attrition.functions.numeric import sum_or_zero
from attrition.functions.sql_text import literal
from attrition.operators.records import skew_aware_join

BILLING_PROJECTS = (10, 20, 30)


@dataclass(frozen=True)
class Rollup:
    """Definition of the daily measures for one event type.

    `facts` are SQL expressions that project an event to the required numeric values before any
    shuffle. `measures` are SQL aggregates over the facts. Facts are null for events of other types.
    """

    event_type: str
    facts: Mapping[str, str]
    measures: Mapping[str, str]


LOGIN_ROLLUP = Rollup(
    "login",
    facts={"disconnected": "int(end_reason <=> 'disconnect')"},
    measures={
        "disconnect_amt": "sum(disconnected)",
        "session_amt": "count(disconnected)",
    },
)
PING_ROLLUP = Rollup(
    "ping",
    facts={"nearest_ping": "array_min(filter(server_pings, ping -> ping >= 0))"},
    measures={"avg_min_ping": "avg(nearest_ping)"},
)
SESSION_ROLLUP = Rollup(
    "match",
    facts={
        "kills": "coalesce(kills, 0)",
        "deaths": "coalesce(deaths, 0)",
        "seconds": "coalesce(duration_s, 0)",
        "won": "int(outcome <=> 'win')",
        "walked_out": "int(outcome <=> 'left')",
    },
    measures={
        "kd": "try_divide(sum(kills), sum(deaths))",
        "win_rate": "avg(won)",
        "leavings_rate": "avg(walked_out)",
        "session_player": "double(sum(seconds))",
    },
)
REPORT_ROLLUP = Rollup(
    "report", facts={"reported": "1"}, measures={"reports_amt": "count(reported)"}
)
PURCHASE_ROLLUP = Rollup(
    "purchase",
    facts={
        "silver": "if(currency = 'silver', coalesce(amount, 0), 0)",
        "gold": "if(currency = 'gold', coalesce(amount, 0), 0)",
    },
    measures={"silver_spent": "double(sum(silver))", "gold_spent": "sum(gold)"},
)
ACTIVITY_ROLLUPS = (
    LOGIN_ROLLUP,
    PING_ROLLUP,
    SESSION_ROLLUP,
    REPORT_ROLLUP,
    PURCHASE_ROLLUP,
)


def extract_event_facts(events_df: DataFrame, rollups: Collection[Rollup]) -> DataFrame:
    """Filter to the events used by the rollups and select their id, date, player, type and facts."""
    fact_exprs = [
        f"if(event_type = {literal(rollup.event_type)}, {expression}, NULL) AS {name}"
        for rollup in rollups
        for name, expression in rollup.facts.items()
    ]
    is_relevant = (
        col("event_type").isin([rollup.event_type for rollup in rollups])
        & col(USER_ID_COL).isNotNull()
    )
    return events_df.filter(is_relevant).selectExpr(
        "event_id",
        f"date(event_ts) AS {LOG_DATE_COL}",
        USER_ID_COL,
        "event_type",
        *fact_exprs,
    )


def build_measure_aggregates(rollups: Collection[Rollup]) -> list[Column]:
    """Build the aggregates over `extract_event_facts` output. A measure is null on days with no event of its type."""
    return [
        expr(
            f"if(bool_or(event_type = {literal(rollup.event_type)}), {agg_expr}, NULL) AS {name}"
        )
        for rollup in rollups
        for name, agg_expr in rollup.measures.items()
    ]


def aggregate_daily_activity(events_df: DataFrame, *rollups: Rollup) -> DataFrame:
    """Compute all rollup measures per player and day. Duplicate events count once, on their event date."""
    return (
        extract_event_facts(events_df, rollups)
        .distinct()
        .groupBy(LOG_DATE_COL, USER_ID_COL)
        .agg(*build_measure_aggregates(rollups))
    )


def aggregate_daily_activity_by_type(
    facts_df: DataFrame, rollups: Collection[Rollup]
) -> DataFrame:
    """Compute all rollups at once from `extract_event_facts` output. Filter on `event_type` to get one rollup's rows."""
    return (
        facts_df.distinct()
        .groupBy("event_type", LOG_DATE_COL, USER_ID_COL)
        .agg(*build_measure_aggregates(rollups))
    )


def aggregate_daily_payments(
    payments_df: DataFrame, project_ids: Collection[int] = BILLING_PROJECTS
) -> DataFrame:
    """Compute each player's daily amount paid and transaction count. Payments have no id, so they are not deduplicated."""
    return (
        payments_df.filter(col("project_id").isin(*project_ids))
        .groupBy(LOG_DATE_COL, USER_ID_COL)
        .agg(sum_or_zero("pay_amt").alias("pay_amt"), count("*").alias("trans_amt"))
    )


def aggregate_daily_abuser_sessions(events_df: DataFrame) -> DataFrame:
    """Count each player's daily matches that included another player who was reported by someone else.

    The minimum and maximum abuser id per match avoid a self-join of its players: a match includes
    an abuser other than the player if and only if either id differs from the player's.
    """
    reports_df = events_df.filter(
        (col("event_type") == "report") & (col(USER_ID_COL) != col("target_user_id"))
    )
    abusers_df = reports_df.select(col("target_user_id").alias(USER_ID_COL)).distinct()
    participants_df = (
        events_df.filter(
            f"event_type = 'match' AND {USER_ID_COL} IS NOT NULL AND match_id IS NOT NULL"
        )
        .select(
            col("event_ts").cast("date").alias(LOG_DATE_COL), USER_ID_COL, "match_id"
        )
        .distinct()
    )
    abuser_matches_df = (
        skew_aware_join(participants_df, abusers_df, [USER_ID_COL], "left_semi")
        .groupBy("match_id")
        .agg(
            F.min(USER_ID_COL).alias("first_abuser"),
            F.max(USER_ID_COL).alias("last_abuser"),
        )
    )
    return (
        skew_aware_join(participants_df, abuser_matches_df, ["match_id"])
        .filter(
            (col("first_abuser") != col(USER_ID_COL))
            | (col("last_abuser") != col(USER_ID_COL))
        )
        .groupBy(LOG_DATE_COL, USER_ID_COL)
        .agg(count("*").alias("sess_with_abusers_amt"))
    )
