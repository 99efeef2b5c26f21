"""Lookback means, updated incrementally as log rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from attrition.columns import LOG_DATE_COL, USER_ID_COL
from attrition.functions.sql_text import quote
from attrition.operators.lookback import WEEKLY_RANGES, DayRange, LookbackAggregator
from attrition.sources.keyed_table import KeyedTable, partition_by_bucket
from attrition.streaming.feeds import NUM_BUCKETS


class LookbackTable:
    """Lookback means with one row per active sampled player. Each mean is stored as a running sum and count."""

    def __init__(
        self,
        sample: DataFrame,
        path: str,
        measures: Sequence[str],
        ranges: Sequence[DayRange] = WEEKLY_RANGES,
        num_buckets: int = NUM_BUCKETS,
    ):
        self._lookback = LookbackAggregator(sample, ranges)
        self._measures = measures
        self._means = [
            f"{measure}_{day_range.name}"
            for measure in measures
            for day_range in ranges
        ]
        self._totals = [
            quote(name + suffix)
            for name in self._means
            for suffix in ("_sum", "_count")
        ]
        id_type = sample.schema[USER_ID_COL].dataType.simpleString()
        schema = ", ".join(
            [f"{USER_ID_COL} {id_type}", *[f"{name} DOUBLE" for name in self._totals]]
        )
        self._table = KeyedTable(
            sample.sparkSession,
            path,
            schema,
            (USER_ID_COL,),
            partition_by_bucket(USER_ID_COL, num_buckets),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch of log rows to the totals. Batches may arrive out of order; already applied ones are skipped."""
        batch_totals_df = self._lookback.totals(
            batch_df.select(USER_ID_COL, LOG_DATE_COL, *self._measures)
        )
        existing_df = self._table.read(batch_df.select(USER_ID_COL))
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in self._totals]
        self._table.upsert(
            existing_df.unionByName(batch_totals_df)
            .groupBy(USER_ID_COL)
            .agg(*sum_exprs),
            batch_id,
        )

    def batches(self) -> set[int]:
        return self._table.batches()

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            USER_ID_COL,
            *[
                f"try_divide({quote(name + '_sum')}, {quote(name + '_count')}) AS {quote(name)}"
                for name in self._means
            ],
        )
