"""Schemas and readers for the input tables.

A data directory contains one Parquet file or directory per table, named `<table>.parquet`. Five tables
make up the game's warehouse; the other seven are an extract in the format the modelling jobs consume.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from attrition.functions.sql_text import quote

WAREHOUSE_SCHEMAS = {
    "accounts": """
        user_id BIGINT, project_id INT, reg_country_name STRING, register_ts TIMESTAMP_NTZ,
        login_first_ts TIMESTAMP_NTZ, login_last_ts TIMESTAMP_NTZ, return_ts TIMESTAMP_NTZ,
        donate_first_ts TIMESTAMP_NTZ""",
    "level_snapshots": "snap_dt DATE, user_id BIGINT, level INT",
    "payment_log": "user_id BIGINT, project_id INT, log_dt DATE, pay_amt DOUBLE",
    "personal_data": "user_id BIGINT, birth_date STRING, gender STRING, phone STRING, created TIMESTAMP_NTZ",
    "game_events": """
        event_id BIGINT, user_id BIGINT, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ,
        event_type STRING, end_reason STRING, server_pings ARRAY<INT>, match_id BIGINT,
        outcome STRING, kills INT, deaths INT, duration_s INT, target_user_id BIGINT, note STRING,
        currency STRING, amount INT""",
}

LOG_SCHEMAS = {
    "raw_payments": "log_dt STRING, user_id STRING, pay_amt DOUBLE, trans_amt INT",
    "raw_logins": "log_dt STRING, user_id STRING, disconnect_amt INT, session_amt INT",
    "raw_sessions": """
        log_dt STRING, user_id STRING, kd DOUBLE, win_rate DOUBLE, leavings_rate DOUBLE,
        session_player DOUBLE""",
    "raw_shop": "log_dt STRING, user_id STRING, silver_spent STRING, gold_spent INT",
    "raw_friction": """
        log_dt STRING, user_id STRING, reports_amt INT, sess_with_abusers_amt INT, avg_min_ping DOUBLE""",
}

EXTRACT_SCHEMAS = {
    "raw_sample": "user_id STRING, is_churned INT, login_last_dt STRING, level INT, donate_total DOUBLE",
    "raw_profiles": """
        line_no BIGINT, user_id STRING, age INT, gender STRING, days_between_reg_fl INT,
        days_between_fl_df INT, has_return_date INT, has_phone_number INT, core_type_nm STRING""",
    **LOG_SCHEMAS,
}

SCHEMAS = WAREHOUSE_SCHEMAS | EXTRACT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the extract's daily activity logs, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in LOG_SCHEMAS}


def read_feature_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the profiles and logs, i.e. every extract table except the sample."""
    return {
        "raw_profiles": read_table(spark, data_dir, "raw_profiles"),
        **read_logs(spark, data_dir),
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST({quote(field.name)} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in StructType.fromDDL(schema)
        ]
    )


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables, loaded from a data directory, a catalog or any other source."""

    accounts: DataFrame
    level_snapshots: DataFrame
    payment_log: DataFrame
    personal_data: DataFrame
    game_events: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        return cls(
            **{name: read_table(spark, data_dir, name) for name in WAREHOUSE_SCHEMAS}
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Warehouse":
        return cls(
            **{name: spark.table(f"{database}.{name}") for name in WAREHOUSE_SCHEMAS}
        )
