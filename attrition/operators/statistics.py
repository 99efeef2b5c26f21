"""Column statistics for cleaning rules. All columns share the same few passes over the data."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from attrition.columns import numeric_columns
from attrition.functions.sql_text import literal, quote
from attrition.operators.order_statistics import (
    interpolate_quantile,
    long_form,
    compute_order_statistics,
    get_quantile_ranks,
)
from attrition.operators.sketches import sketch_quantiles
from attrition.runtime import run_concurrently

# Mode of pre-aggregated (`value`, `rows`) counts; ties resolve to the smallest value.
MODE_EXPR = "min_by(value, struct(-rows, value))"


@dataclass(frozen=True)
class StatisticsSpec:
    """The statistics to compute for one column.

    `filled_quantiles` are computed after imputing nulls with a constant that may be chosen later.
    If `at_least` is set, smaller values are treated as null.
    """

    quantiles: tuple[float, ...] = ()
    filled_quantiles: tuple[float, ...] = ()
    mean: bool = False
    mode: bool = False
    at_least: float | None = None

    def ranks(self, count: int, null_count: int) -> set[int]:
        filled_ranks = get_quantile_ranks(self.filled_quantiles, count + null_count)
        return (
            get_quantile_ranks(self.quantiles, count)
            | filled_ranks
            | {rank - null_count for rank in filled_ranks}
        )


@dataclass
class ColumnSummary:
    """The requested statistics for one column. They are `None` if the column has no non-null values."""

    count: int = 0
    nulls: int = 0
    value_at: Callable[[int], float] | None = None
    mean: float | None = None
    mode: float | str | None = None

    def quantile(
        self, probability: float, raised_to: float | None = None
    ) -> float | None:
        """Return a quantile of the values, optionally after clipping them to the lower bound `raised_to`."""
        lower_bound = -math.inf if raised_to is None else raised_to
        return interpolate_quantile(
            lambda rank: max(self.value_at(rank), lower_bound), probability, self.count
        )

    def filled_quantile(
        self, probability: float, fill_value: float | None
    ) -> float | None:
        """Return a quantile of the column with nulls replaced by `fill_value`.

        Inserting the fill values shifts the ranks of larger values up by the null count. The value at any
        rank is therefore `fill_value` clamped between two original values, so no extra pass is needed.
        """
        if fill_value is None:
            return None

        def filled_value_at(rank: int) -> float:
            lower_bound = (
                self.value_at(rank - self.nulls) if rank >= self.nulls else -math.inf
            )
            upper_bound = self.value_at(rank) if rank < self.count else math.inf
            return min(max(fill_value, lower_bound), upper_bound)

        return interpolate_quantile(
            filled_value_at, probability, self.count + self.nulls
        )


def summarise_columns(
    df: DataFrame, specs: Mapping[str, StatisticsSpec], rank_error: float = 0.0
) -> dict[str, ColumnSummary]:
    """Compute the requested statistics for each column.

    Quantiles are exact by default. With a positive `rank_error`, they are estimated from sketches
    in one pass, each within that fraction of the row count of its true rank.
    """
    masked_cols = {
        name: expr(
            f"if({quote(name)} >= {literal(spec.at_least)}, {quote(name)}, NULL)"
        )
        for name, spec in specs.items()
        if spec.at_least is not None
    }
    df = df.withColumns(masked_cols)
    numeric_cols = set(numeric_columns(df))
    quantile_specs = {
        name: spec
        for name, spec in specs.items()
        if spec.quantiles or spec.filled_quantiles
    }
    mode_cols = [name for name, spec in specs.items() if spec.mode]
    quantile_summaries, means, numeric_modes, string_modes = run_concurrently(
        lambda: (
            _compute_approx_summaries(df, list(quantile_specs), rank_error)
            if rank_error
            else _compute_exact_summaries(df, quantile_specs)
        ),
        lambda: _means(df, [name for name, spec in specs.items() if spec.mean]),
        lambda: _compute_modes(
            df, [name for name in mode_cols if name in numeric_cols], long_form
        ),
        lambda: _compute_modes(
            df, [name for name in mode_cols if name not in numeric_cols], text_long_form
        ),
    )
    summaries = {name: quantile_summaries.get(name, ColumnSummary()) for name in specs}
    for name, summary in summaries.items():
        summary.mean, summary.mode = means.get(name), (
            numeric_modes | string_modes
        ).get(name)
    return summaries


def text_long_form(
    df: DataFrame, columns: Sequence[str], event: str = "0"
) -> DataFrame:
    """Unpivot columns like `long_form`, casting the values to strings."""
    array_expr = f"CAST(array({', '.join(f'string({quote(name)})' for name in columns)}) AS array<string>)"
    return df.selectExpr(
        f"posexplode({array_expr}) AS (series, value)",
        "1L AS rows",
        f"bigint({event}) AS events",
    )


def count_values(long_df: DataFrame) -> DataFrame:
    """Aggregate long-form values to one row per series and distinct value."""
    return long_df.groupBy("series", "value").agg(
        F.sum("rows").alias("rows"), F.sum("events").alias("events")
    )


def _compute_exact_summaries(
    df: DataFrame, specs: Mapping[str, StatisticsSpec]
) -> dict[str, ColumnSummary]:
    if not specs:
        return {}
    series_specs = list(specs.values())
    order_stats = compute_order_statistics(
        long_form(df, list(specs)),
        len(specs),
        lambda series, count, nulls: series_specs[series].ranks(count, nulls),
    )
    return {
        name: ColumnSummary(stats.count, stats.nulls, stats.value_at)
        for name, stats in zip(specs, order_stats)
    }


def _compute_approx_summaries(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> dict[str, ColumnSummary]:
    """Collect a fine grid of quantiles from each column's sketch, so that any rank can be looked up later."""
    if not columns:
        return {}
    num_steps = math.ceil(1 / rank_error)
    estimates_df = sketch_quantiles(
        long_form(df, columns),
        [step / num_steps for step in range(num_steps + 1)],
        rank_error,
    )

    def to_summary(row: Row) -> ColumnSummary:
        count = row.value_count
        return ColumnSummary(
            count,
            row.row_count - count,
            lambda rank: row.estimates[round((rank + 0.5) / count * num_steps)],
        )

    return {columns[row.series]: to_summary(row) for row in estimates_df.collect()}


def _means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    means_df = long_form(df, columns).groupBy("series").agg(avg("value"))
    return {columns[series]: mean for series, mean in means_df.collect()}


def _compute_modes(
    df: DataFrame, columns: Sequence[str], unpivot: Callable[..., DataFrame]
) -> dict[str, float | str]:
    if not columns:
        return {}
    modes_df = (
        count_values(unpivot(df, columns).filter("value IS NOT NULL"))
        .groupBy("series")
        .agg(expr(MODE_EXPR))
    )
    return {columns[series]: mode for series, mode in modes_df.collect()}
