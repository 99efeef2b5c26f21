"""Exact quantiles of many series at once, without sorting the data or collecting a series in one task.

Spark's `percentile` keeps all distinct values of a column in one buffer. Here, a first pass builds a
histogram with logarithmic buckets to locate the bucket of each target rank. Each further pass
subdivides only those buckets, until every target rank lies in a range of equal values.
This takes two passes for a million rows and usually three for a hundred billion.

The input is in long format: an integer `series`, a double `value`, the number of `rows` that have
this value, and the number of `events` (positive labels) among them.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from attrition.functions.sql_text import double_sql, double_array_sql
from attrition.runtime import create_small_dataframe

FAN_OUT = 65_536

# Buckets are about 9% wide and numbered in value order. Fewer than 40,000 cover all doubles.
_BUCKET_EXPR = (
    "if(value = 0, 0, int(signum(value) * least(12 * ln(abs(value)) + 10000, 19999D)))"
)

RankSelector = Callable[[int, int, int], Iterable[int]]


class ValueRange(NamedTuple):
    """A contiguous range of a sorted series, with the row and event counts before and within it."""

    low: float
    high: float
    rows_before: int
    rows: int
    events_before: int
    events: int

    def holds(self, rank: int) -> bool:
        return self.rows_before <= rank < self.rows_before + self.rows


@dataclass
class Distribution:
    """Counts and order statistics of one series. `runs` maps each zero-based target rank to its range of equal values."""

    count: int = 0
    nulls: int = 0
    runs: dict[int, ValueRange] = field(default_factory=dict)

    def value_at(self, rank: int) -> float:
        return self.runs[rank].low

    def quantile(self, probability: float) -> float | None:
        return interpolate_quantile(self.value_at, probability, self.count)


class _RankSearch(NamedTuple):
    series: int
    bucket: int
    run: ValueRange
    ranks: list[int]


def long_form(df: DataFrame, columns: Sequence[str], event: str = "0") -> DataFrame:
    """Unpivot numeric columns into series numbered in the order given. `event` is a SQL expression yielding 0 or 1."""
    unpivoted_df = df.selectExpr(
        f"posexplode({double_array_sql(columns)}) AS (series, value)",
        f"bigint({event}) AS events",
    )
    return unpivoted_df.selectExpr(
        "series", f"{double_sql('value')} AS value", "1L AS rows", "events"
    )


def get_quantile_position(probability: float | Fraction, count: int) -> Fraction:
    """Return the fractional index of a quantile among `count` sorted values, treating 0.95 as exactly 95/100."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, got {probability}")
    return Fraction(str(probability)) * (count - 1)


def get_quantile_ranks(
    probabilities: Iterable[float | Fraction], count: int
) -> set[int]:
    """Return the ranks needed to interpolate the given quantiles."""
    positions = [
        get_quantile_position(probability, count) for probability in probabilities
    ]
    return {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }


def interpolate_quantile(
    value_at: Callable[[int], float], probability: float | Fraction, count: int
) -> float | None:
    """Return a linearly interpolated quantile of `count` sorted values, or `None` if there are none."""
    if count == 0:
        return None
    position = get_quantile_position(probability, count)
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    if not (math.isfinite(lower) and math.isfinite(upper)):
        return lower + upper
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1))


def compute_order_statistics(
    values_df: DataFrame,
    series_count: int,
    select_ranks: RankSelector,
    fan_out: int = FAN_OUT,
) -> list[Distribution]:
    """Find the values at the ranks returned by `select_ranks(series, count, nulls)`.

    Out-of-range ranks are ignored. `values_df` is scanned once per pass, so it should be cheap to read.
    """
    values_df = values_df.withColumn("bucket", expr(_BUCKET_EXPR))
    distributions = [Distribution() for _ in range(series_count)]
    searches = []
    for series, (null_count, buckets) in _compute_histograms(values_df).items():
        count = sum(value_range.rows for value_range in buckets.values())
        distributions[series].count, distributions[series].nulls = count, null_count
        ranks = sorted(set(select_ranks(series, count, null_count)))
        searches += [
            _RankSearch(
                series, bucket, value_range, list(filter(value_range.holds, ranks))
            )
            for bucket, value_range in buckets.items()
        ]

    while True:
        for search in searches:
            distributions[search.series].runs.update(
                dict.fromkeys(search.ranks, search.run)
            )
        unresolved = [
            search
            for search in searches
            if search.ranks and search.run.low < search.run.high
        ]
        if not unresolved:
            return distributions
        searches = _refine_searches(values_df, unresolved, fan_out)


def _build_range_aggregates() -> Iterable[Column]:
    return map(
        expr,
        [
            "min(value) AS low",
            "max(value) AS high",
            "sum(rows) AS rows",
            "sum(events) AS events",
        ],
    )


def _compute_histograms(
    values_df: DataFrame,
) -> dict[int, tuple[int, dict[int, ValueRange]]]:
    """Return the null count and the value range of each non-empty bucket, keyed by series."""
    bucket_stats = (
        values_df.groupBy("series", "bucket")
        .agg(*_build_range_aggregates())
        .toArrow()
        .sort_by("bucket")
    )
    null_counts = defaultdict(int)
    cumulative_rows = defaultdict(int)
    cumulative_events = defaultdict(int)
    buckets = defaultdict(dict)
    for series, bucket, low, high, rows, events in zip(
        *bucket_stats.to_pydict().values()
    ):
        if bucket is None:
            null_counts[series] = rows
        else:
            buckets[series][bucket] = ValueRange(
                low,
                high,
                cumulative_rows[series],
                rows,
                cumulative_events[series],
                events,
            )
            cumulative_rows[series] += rows
            cumulative_events[series] += events
    return {
        series: (null_counts[series], buckets[series])
        for series in null_counts.keys() | buckets.keys()
    }


def _refine_searches(
    values_df: DataFrame, searches: list[_RankSearch], fan_out: int
) -> list[_RankSearch]:
    """Split each value range into at most `fan_out` + 1 subranges and collect only those containing a target rank."""
    targets_df = create_small_dataframe(
        values_df.sparkSession,
        [
            (
                index,
                series,
                bucket,
                value_range.low,
                value_range.high,
                value_range.rows <= fan_out,
                [rank - value_range.rows_before for rank in ranks],
            )
            for index, (series, bucket, value_range, ranks) in enumerate(searches)
        ],
        "search INT, series INT, bucket INT, start DOUBLE, stop DOUBLE, few BOOLEAN, offsets ARRAY<BIGINT>",
    )
    cumulative_window = (
        Window.partitionBy("search")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subranges_df = (
        values_df.join(broadcast(targets_df.drop("offsets")), ["series", "bucket"])
        .filter("value >= start AND value <= stop")
        .groupBy(
            "search",
            expr(
                f"if(few, value, floor((value - start) / (stop - start) * {fan_out}))"
            ),
        )
        .agg(*_build_range_aggregates())
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(cumulative_window) - col(name)
                for name in ("rows", "events")
            }
        )
        .join(broadcast(targets_df.select("search", "offsets")), "search")
        .filter(
            "exists(offsets, wanted -> wanted >= rows_before AND wanted < rows_before + rows)"
        )
        .select("search", *ValueRange._fields)
    )
    refined = []
    for index, low, high, rows_before, rows, events_before, events in zip(
        *subranges_df.toArrow().to_pydict().values()
    ):
        series, bucket, parent_range, ranks = searches[index]
        value_range = ValueRange(
            low,
            high,
            parent_range.rows_before + rows_before,
            rows,
            parent_range.events_before + events_before,
            events,
        )
        refined.append(
            _RankSearch(
                series, bucket, value_range, list(filter(value_range.holds, ranks))
            )
        )
    return refined
