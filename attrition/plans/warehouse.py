"""Warehouse queries: cohorts, profiles, daily rollups and staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from attrition.columns import LOG_DATE_COL, USER_ID_COL
from attrition.functions.dates import Period
from attrition.functions.numeric import sum_or_zero
from attrition.jobs.staged_load import (
    STAGING_SCHEMAS,
    LoadSettings,
    StagedLoad,
    build_warehouse_dataset,
)
from attrition.operators import cohort, rollups
from attrition.operators.audit import audit_table
from attrition.operators.profiles import get_latest_personal_records
from attrition.plans.common import pack_means_into_arrays
from attrition.runtime import new_work_dir, create_small_dataframe
from attrition.sources import delimited
from attrition.sources.staging import StagingTable
from attrition.sources.tables import Warehouse, read_table


def label_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label players as churned or retained in the churn window and assign each an anchor date."""
    return cohort.label_cohort(read_table(spark, data_dir, "accounts"))


def daily_max_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum level per player and day within the churn window."""
    return cohort.daily_max_level(
        read_table(spark, data_dir, "level_snapshots"), cohort.CohortRules().window
    )


def spend_to_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each labelled player's payments up to their anchor date, with zeros for non-payers."""
    return cohort.with_spend_to_anchor(
        label_cohort(spark, data_dir), read_table(spark, data_dir, "payment_log")
    )


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players remaining after each cohort filter, to help detect selection bias."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return cohort.cohort_funnel(
        warehouse.accounts, warehouse.level_snapshots, warehouse.payment_log
    )


def latest_personal_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest personal data records for each player, including ties."""
    return get_latest_personal_records(read_table(spark, data_dir, "personal_data"))


def build_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the sample: labelled paying players with their level and spend as of the anchor date."""
    return _create_staged_load(spark, data_dir).fill("sample")


def build_sample_with_non_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sample including non-payers with zero spend, for churn analysis across the whole player base."""
    return _create_staged_load(
        spark, data_dir, LoadSettings(cohort.CohortRules(require_payment=False))
    ).fill("sample")


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the static attributes of the sampled players."""
    load_job = _create_staged_load(spark, data_dir)
    load_job.fill("sample")
    return load_job.fill("profiles")


def daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amount and transaction count per player and day."""
    return rollups.aggregate_daily_payments(read_table(spark, data_dir, "payment_log"))


def daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints filed per player and day."""
    return rollups.aggregate_daily_activity(
        read_table(spark, data_dir, "game_events"), rollups.REPORT_ROLLUP
    )


def daily_abuser_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches shared with a reported player, per player and day."""
    return rollups.aggregate_daily_abuser_sessions(
        read_table(spark, data_dir, "game_events")
    )


def daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client sessions and technical disconnects per player and day."""
    return rollups.aggregate_daily_activity(
        read_table(spark, data_dir, "game_events"), rollups.LOGIN_ROLLUP
    )


def daily_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ping to the nearest responding server per player and day."""
    return rollups.aggregate_daily_activity(
        read_table(spark, data_dir, "game_events"), rollups.PING_ROLLUP
    )


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kill/death ratio, win rate, leave rate and seconds played per player and day."""
    return rollups.aggregate_daily_activity(
        read_table(spark, data_dir, "game_events"), rollups.SESSION_ROLLUP
    )


def daily_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the silver and gold spent per player and day."""
    return rollups.aggregate_daily_activity(
        read_table(spark, data_dir, "game_events"), rollups.PURCHASE_ROLLUP
    )


def staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and export all nine staging tables, and return the audit report."""
    load_job = _create_staged_load(spark, data_dir)
    load_job.run()
    return load_job.report()


def warehouse_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide training dataset directly from the warehouse, without staging the daily tables."""
    dataset = build_warehouse_dataset(Warehouse.from_folder(spark, data_dir))
    return pack_means_into_arrays(
        dataset.withColumn(USER_ID_COL, dataset[USER_ID_COL].cast("string"))
    )


def export_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the game log as compressed CSV and read it back. Arrays are dropped because CSV cannot store them."""
    events = read_table(spark, data_dir, "game_events").drop("server_pings")
    return delimited.export_table(spark, events, new_work_dir(spark, "export"))


def reload_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage daily payments incrementally by period, then run a full reload, auditing the table after each step."""
    payments_df = daily_payments(spark, data_dir)
    table = StagingTable(
        spark, new_work_dir(spark, "payments"), STAGING_SCHEMAS["payments"]
    )
    history = Period(date(2019, 1, 1), date(2019, 9, 1))
    september = Period(date(2019, 9, 1), date(2019, 10, 1))
    actions = [
        ("create", table.create),
        (
            "append",
            lambda: table.append(payments_df.filter(history.contains(LOG_DATE_COL))),
        ),
        (
            "append",
            lambda: table.append(payments_df.filter(september.contains(LOG_DATE_COL))),
        ),
        ("create", table.create),
        ("truncate", table.truncate),
        ("append", lambda: table.append(payments_df)),
    ]
    audit_rows = []
    for step, (name, action) in enumerate(actions, start=1):
        action()
        audit_rows.append(
            (step, name, *audit_table(table.read(), sum_or_zero("pay_amt")).first())
        )
    return create_small_dataframe(
        spark,
        audit_rows,
        "step INT, action STRING, row_count BIGINT, user_count BIGINT, pay_total DOUBLE",
    )


def _create_staged_load(
    spark: SparkSession, data_dir: str, settings: LoadSettings = LoadSettings()
) -> StagedLoad:
    return StagedLoad(
        Warehouse.from_folder(spark, data_dir), new_work_dir(spark, "staging"), settings
    )
