"""Average daily measures over look-back ranges, counted back from each player's anchor date."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, octet_length
from pyspark.sql.types import DateType

from attrition.columns import ANCHOR_DATE_COL, LOG_DATE_COL, USER_ID_COL
from attrition.functions.dates import lookback_day_number
from attrition.functions.parsing import to_date_column, to_double_column
from attrition.operators.records import skew_aware_join
from attrition.runtime import apply_join_hint

_DAY_NUMBER_COL = "_day_number"

# Estimated size of an anchor row in a hash table, excluding the user id.
_ANCHOR_BYTES = 32


@dataclass(frozen=True)
class DayRange:
    """Day numbers from `first` to `last`, inclusive; `None` means unbounded. The anchor date is day 1."""

    name: str
    first: int | None
    last: int | None

    @property
    def condition(self) -> str:
        lower = "true" if self.first is None else f"{_DAY_NUMBER_COL} >= {self.first}"
        upper = "true" if self.last is None else f"{_DAY_NUMBER_COL} <= {self.last}"
        return f"({lower} AND {upper})"

    def dates(self, earliest_anchor: date | None, latest_anchor: date | None) -> Column:
        """Return a pushdown-friendly predicate for log dates in this range for any anchor between the two given."""
        earliest, latest = (
            lit(anchor).cast("date") for anchor in (earliest_anchor, latest_anchor)
        )
        start_filter = (
            lit(True)
            if self.last is None
            else col(LOG_DATE_COL) >= date_sub(earliest, self.last - 1)
        )
        end_filter = (
            lit(True)
            if self.first is None
            else col(LOG_DATE_COL) <= date_sub(latest, self.first - 1)
        )
        return start_filter & end_filter


def ranges_from_bounds(
    bounds: Iterable[tuple[int, int]], *, less: bool = False, more: bool = False
) -> tuple[DayRange, ...]:
    """Build ranges numbered from 1, which may overlap, plus optional open-ended ranges below and above them."""
    ranges = [
        DayRange(str(number), first, last)
        for number, (first, last) in enumerate(bounds, start=1)
    ]
    if not ranges or any(day_range.first > day_range.last for day_range in ranges):
        raise ValueError(
            "Look-back needs at least one range, each with its first day at or before its last"
        )
    below = (
        [DayRange("less", None, min(day_range.first for day_range in ranges) - 1)]
        if less
        else []
    )
    above = (
        [DayRange("more", max(day_range.last for day_range in ranges) + 1, None)]
        if more
        else []
    )
    return (*below, *ranges, *above)


def build_regular_ranges(
    days: int = 7, count: int = 4, *, less: bool = True, more: bool = True
) -> tuple[DayRange, ...]:
    """Build `count` contiguous ranges of `days` days, the first ending on the anchor date."""
    return ranges_from_bounds(
        [(index * days + 1, (index + 1) * days) for index in range(count)],
        less=less,
        more=more,
    )


def build_period_ranges(
    start_date: date, end_date: date, count: int = 4
) -> tuple[DayRange, ...]:
    """Split a period into up to `count` ranges, each one day longer than an even split would give."""
    base_days = ((end_date - start_date).days + 1) // count
    if base_days < 1:
        raise ValueError(
            f"The period from {start_date} to {end_date} is too short for {count} look-back ranges"
        )
    return ranges_from_bounds(
        (start, start + base_days)
        for start in range(1, base_days * count + 1, base_days + 1)
    )


def get_anchor_date_bounds(sample: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest parseable anchor dates."""
    anchor_date = to_date_column(sample, ANCHOR_DATE_COL)
    earliest, latest = sample.agg(F.min(anchor_date), F.max(anchor_date)).first()
    if earliest is None:
        raise ValueError(
            "The sample has no readable anchor date to derive look-back ranges from"
        )
    return earliest, latest


def get_measure_columns(log_df: DataFrame) -> list[str]:
    """Return all columns of a daily log except the user id and log date."""
    return [name for name in log_df.columns if name not in (USER_ID_COL, LOG_DATE_COL)]


WEEKLY_RANGES = build_regular_ranges()


class LookbackAggregator:
    """Aggregates any number of daily logs for one sample, each in a single conditional aggregation.

    Rows for players outside the sample or without a parseable date are ignored. Rows are not deduplicated.
    """

    def __init__(self, sample: DataFrame, ranges: Sequence[DayRange] = WEEKLY_RANGES):
        self.ranges = ranges
        anchors_df = sample.select(
            USER_ID_COL, to_date_column(sample, ANCHOR_DATE_COL).alias(ANCHOR_DATE_COL)
        ).filter(f"{USER_ID_COL} IS NOT NULL")
        row_bytes = octet_length(col(USER_ID_COL).cast("string")) + _ANCHOR_BYTES
        total_bytes, earliest, latest = anchors_df.agg(
            F.sum(row_bytes), F.min(ANCHOR_DATE_COL), F.max(ANCHOR_DATE_COL)
        ).first()
        self._anchors = apply_join_hint(anchors_df, total_bytes or 0)
        self._covered = _get_covering_range(ranges)
        self._days_in_reach = self._covered.dates(earliest, latest)

    def means(self, log_df: DataFrame) -> DataFrame:
        """Return one row per active player, with the mean of each measure in each range as `<measure>_<range>`."""
        return (
            self._numbered(log_df)
            .groupBy(USER_ID_COL)
            .agg(*self._per_range(log_df, {"": "avg"}))
        )

    def totals(self, log_df: DataFrame) -> DataFrame:
        """Return the `_sum` and `_count` of each mean for players with a dated row. Both are additive across batches."""
        dated_df = self._numbered(log_df).filter(f"{_DAY_NUMBER_COL} IS NOT NULL")
        return dated_df.groupBy(USER_ID_COL).agg(
            *self._per_range(log_df, {"_sum": "sum", "_count": "count"})
        )

    def _per_range(
        self, log_df: DataFrame, functions_by_suffix: Mapping[str, str]
    ) -> list[Column]:
        """Build an aggregate expression per measure, range and function, aliased with the function's suffix."""
        return [
            expr(
                f"{function}(value_{index}) FILTER (WHERE {day_range.condition})"
            ).alias(f"{measure}_{day_range.name}{suffix}")
            for index, measure in enumerate(get_measure_columns(log_df))
            for day_range in self.ranges
            for suffix, function in functions_by_suffix.items()
        ]

    def _numbered(self, log_df: DataFrame) -> DataFrame:
        """Join the log's values to the anchor dates and add each row's day number.

        A small sample is broadcast, so the log is not shuffled at all. Otherwise the log is shuffled once,
        for a join in which Spark can split skewed keys. No sort is needed as long as each task's anchors
        fit in memory. Only per-player partial aggregates are shuffled after that.
        """
        if isinstance(log_df.schema[LOG_DATE_COL].dataType, DateType):
            log_df = log_df.filter(self._days_in_reach)
        value_cols = {
            f"value_{index}": to_double_column(log_df, measure)
            for index, measure in enumerate(get_measure_columns(log_df))
        }
        parsed_df = log_df.select(
            USER_ID_COL, to_date_column(log_df, LOG_DATE_COL), *value_cols.values()
        ).toDF(USER_ID_COL, LOG_DATE_COL, *value_cols)
        joined_df = skew_aware_join(
            parsed_df.filter(f"{USER_ID_COL} IS NOT NULL"), self._anchors, [USER_ID_COL]
        )
        # Without the coalesce, Spark infers an IS NOT NULL filter that would parse every date a second time.
        is_covered = f"coalesce({self._covered.condition}, false)"
        return joined_df.withColumn(
            _DAY_NUMBER_COL, lookback_day_number(ANCHOR_DATE_COL, LOG_DATE_COL)
        ).filter(is_covered)


def _get_covering_range(ranges: Sequence[DayRange]) -> DayRange:
    first_days = [day_range.first for day_range in ranges]
    last_days = [day_range.last for day_range in ranges]
    return DayRange(
        "all",
        None if None in first_days else min(first_days),
        None if None in last_days else max(last_days),
    )
