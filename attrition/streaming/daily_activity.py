"""Incremental daily activity aggregates that handle late and duplicate events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from attrition.columns import LOG_DATE_COL, USER_ID_COL
from attrition.operators.rollups import (
    ACTIVITY_ROLLUPS,
    Rollup,
    extract_event_facts,
    build_measure_aggregates,
)
from attrition.runtime import materialize, create_small_dataframe
from attrition.sources.keyed_table import KeyedTable, partition_by_day
from attrition.sources.tables import SCHEMAS


class DailyActivityTable:
    """Rollup measures per player and day, with the highest contributing batch ID in `last_delivery`.

    Ratios can't be updated from their previous value, so a few fields of every event are stored in a
    deduplicated fact table (the ledger). Only the player-days that a batch changes are re-aggregated.
    Both tables are partitioned by day, and a batch with no changes triggers no writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rollups: Sequence[Rollup] = ACTIVITY_ROLLUPS,
    ):
        self._rollups = rollups
        empty_facts_df = self._facts(
            create_small_dataframe(spark, [], SCHEMAS["game_events"]), 0
        )
        self._event = tuple(empty_facts_df.drop("delivery").columns)
        self._ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            empty_facts_df.schema.toDDL(),
            self._event,
            partition_by_day(LOG_DATE_COL),
        )
        daily_schema = self._roll_up(empty_facts_df).schema.toDDL()
        self._days = KeyedTable(
            spark,
            f"{path}/days",
            daily_schema,
            (LOG_DATE_COL, USER_ID_COL),
            partition_by_day(LOG_DATE_COL),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of game events. Batches may arrive out of order."""
        incoming_df = self._facts(batch_df, batch_id)
        existing_df = self._ledger.read(
            incoming_df.select(LOG_DATE_COL, USER_ID_COL)
        ).withColumn("stored", col("delivery"))
        is_new_or_updated = expr(
            "max(delivery) IS DISTINCT FROM max(stored) AS is_news"
        )
        grouped_by_event = existing_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).groupBy(*self._event)
        facts_df = materialize(
            grouped_by_event.agg(F.max("delivery").alias("delivery"), is_new_or_updated)
        )
        if not facts_df.filter("is_news").isEmpty():
            # Write the ledger last so that a batch retried after a partial failure still counts as a change.
            self._days.upsert(
                self._roll_up(facts_df, bool_or("is_news").alias("changed")).filter(
                    "changed"
                )
            )
            self._ledger.upsert(facts_df.filter("is_news"))

    def batches(self) -> set[int]:
        """Return an empty set: events are deduplicated by content, so no batch is skipped by ID."""
        return set()

    def read(self) -> DataFrame:
        return self._days.read()

    def _facts(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        return extract_event_facts(events_df, self._rollups).withColumn(
            "delivery", lit(batch_id).cast("int")
        )

    def _roll_up(self, facts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        max_batch_id = F.max("delivery").alias("last_delivery")
        return facts_df.groupBy(LOG_DATE_COL, USER_ID_COL).agg(
            *build_measure_aggregates(self._rollups), max_batch_id, *extra_aggs
        )
