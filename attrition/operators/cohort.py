"""Label churned and retained players, and compute their level and spend as of their anchor date."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from attrition.columns import ANCHOR_DATE_COL, LOG_DATE_COL, LABEL_COL, USER_ID_COL
from attrition.functions.dates import Period
from attrition.functions.draws import DEFAULT_SEED, portable_uniform
from attrition.functions.numeric import sum_or_zero
from attrition.operators.records import skew_aware_join
from attrition.operators.rollups import (
    BILLING_PROJECTS,
    LOGIN_ROLLUP,
    aggregate_daily_payments,
)

GAME_PROJECT_ID = 1234
INACTIVITY_DAYS = 30


@dataclass(frozen=True)
class CohortRules:
    """Labelling and eligibility criteria for a sample.

    A player has churned if their last login falls in `window`. A player is retained if their first login
    is more than `margin_days` before the window and their last login is more than `margin_days` after it.
    """

    window: Period = Period(date(2019, 9, 1), date(2019, 10, 1))
    min_level: int = 1
    max_level: int = 100
    margin_days: int = INACTIVITY_DAYS
    project: int = GAME_PROJECT_ID
    billing_projects: tuple[int, ...] = BILLING_PROJECTS
    require_payment: bool = True
    seed: int = DEFAULT_SEED


def label_cohort(
    accounts_df: DataFrame, rules: CohortRules = CohortRules()
) -> DataFrame:
    """Label churned and retained players in a single scan, and filter out all others.

    The anchor date is the last login date for churned players and a seeded random day in the window
    for retained players, so that both classes are observed over the same dates.
    """
    margin = timedelta(days=rules.margin_days)
    is_churned = rules.window.contains("login_last_ts")
    is_retained = (col("login_first_ts") < lit(rules.window.start - margin)) & (
        col("login_last_ts") > lit(rules.window.end + margin)
    )
    random_day = rules.window.day_at(portable_uniform(rules.seed, col(USER_ID_COL)))
    return accounts_df.filter(
        (col("project_id") == rules.project) & (is_churned | is_retained)
    ).select(
        USER_ID_COL,
        is_churned.cast("int").alias(LABEL_COL),
        when(is_churned, col("login_last_ts").cast("date"))
        .otherwise(random_day)
        .alias(ANCHOR_DATE_COL),
    )


def daily_max_level(snapshots_df: DataFrame, period: Period) -> DataFrame:
    """Return each player's maximum level per snapshot date within the period."""
    return (
        snapshots_df.filter(period.contains("snap_dt"))
        .groupBy("snap_dt", USER_ID_COL)
        .agg(F.max("level").alias("level"))
    )


def with_level_at_anchor(
    cohort_df: DataFrame, snapshots_df: DataFrame, period: Period
) -> DataFrame:
    """Add each player's maximum level on the anchor date, or null if there is no snapshot for that exact date."""
    levels_df = daily_max_level(snapshots_df, period).withColumnRenamed(
        "snap_dt", ANCHOR_DATE_COL
    )
    return cohort_df.join(levels_df, [ANCHOR_DATE_COL, USER_ID_COL], "left").select(
        *cohort_df.columns, "level"
    )


def with_spend_to_anchor(
    cohort_df: DataFrame, payments_df: DataFrame, rules: CohortRules = CohortRules()
) -> DataFrame:
    """Add each player's payment count and total spend up to and including the anchor date.

    Payments are pre-aggregated by day before the join, which bounds the row count per join key.
    """
    daily_df = aggregate_daily_payments(
        payments_df.filter(col(LOG_DATE_COL) < lit(rules.window.end)),
        rules.billing_projects,
    )
    join_condition = (col("payer") == col(USER_ID_COL)) & (
        col(LOG_DATE_COL) <= col(ANCHOR_DATE_COL)
    )
    return (
        cohort_df.join(
            daily_df.withColumnRenamed(USER_ID_COL, "payer"), join_condition, "left"
        )
        .groupBy(*cohort_df.columns)
        .agg(
            sum_or_zero("trans_amt").alias("payment_count"),
            sum_or_zero("pay_amt").alias("donate_total"),
        )
    )


def build_sample(
    accounts_df: DataFrame,
    snapshots_df: DataFrame,
    payments_df: DataFrame,
    rules: CohortRules = CohortRules(),
) -> DataFrame:
    """Return the labelled players who are in the level range and, if `rules.require_payment` is set, have paid."""
    return _filter_eligible_players(
        label_cohort(accounts_df, rules), snapshots_df, payments_df, rules
    )


def build_active_sample(
    accounts_df: DataFrame,
    events_df: DataFrame,
    snapshots_df: DataFrame,
    payments_df: DataFrame,
    anchor_date: date,
    rules: CohortRules = CohortRules(),
) -> DataFrame:
    """Build an unlabelled sample of active players, all with the same `anchor_date`.

    Includes players who logged in during the `margin_days` up to and including that date, and who meet
    the level and payment criteria as of that date.
    """
    end_date = anchor_date + timedelta(days=1)
    activity_period = Period(end_date - timedelta(days=rules.margin_days), end_date)
    logins_df = events_df.filter(
        (col("event_type") == LOGIN_ROLLUP.event_type)
        & activity_period.contains("event_ts")
    ).select(USER_ID_COL)
    active_df = logins_df.distinct().join(
        accounts_df.filter(col("project_id") == rules.project), USER_ID_COL, "left_semi"
    )
    cohort_df = active_df.withColumn(ANCHOR_DATE_COL, lit(anchor_date))
    return _filter_eligible_players(
        cohort_df,
        snapshots_df,
        payments_df,
        replace(rules, window=Period(anchor_date, end_date)),
    )


def cohort_funnel(
    accounts_df: DataFrame,
    snapshots_df: DataFrame,
    payments_df: DataFrame,
    rules: CohortRules = CohortRules(),
) -> DataFrame:
    """Count the players remaining after each eligibility filter, by anchor date and label."""
    in_level_range = col("level").between(rules.min_level, rules.max_level)
    return (
        _with_level_and_spend(
            label_cohort(accounts_df, rules), snapshots_df, payments_df, rules
        )
        .groupBy(ANCHOR_DATE_COL, LABEL_COL)
        .agg(
            count("*").alias("labelled"),
            count("level").alias("with_level"),
            count_if(in_level_range).alias("in_level_range"),
            count_if(in_level_range & (col("payment_count") > 0)).alias("with_payment"),
        )
    )


def restrict_to_players(df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Filter `df` to the players in `players_df`, whose ids may be stored as strings."""
    ids_df = players_df.select(
        col(USER_ID_COL).try_cast(df.schema[USER_ID_COL].dataType).alias(USER_ID_COL)
    )
    return skew_aware_join(df, ids_df.dropna(), [USER_ID_COL], "left_semi")


def _with_level_and_spend(
    cohort_df: DataFrame,
    snapshots_df: DataFrame,
    payments_df: DataFrame,
    rules: CohortRules,
) -> DataFrame:
    return with_spend_to_anchor(
        with_level_at_anchor(cohort_df, snapshots_df, rules.window), payments_df, rules
    )


def _filter_eligible_players(
    cohort_df: DataFrame,
    snapshots_df: DataFrame,
    payments_df: DataFrame,
    rules: CohortRules,
) -> DataFrame:
    in_level_range = col("level").between(rules.min_level, rules.max_level)
    sample_df = _with_level_and_spend(
        cohort_df, snapshots_df, payments_df, rules
    ).filter(in_level_range)
    if rules.require_payment:
        sample_df = sample_df.filter("payment_count > 0")
    return sample_df.select(*cohort_df.columns, "level", "donate_total")
