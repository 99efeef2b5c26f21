"""Profiling reports for logs and datasets, used before modelling."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from attrition.columns import LABEL_COL, filter_labelled, numeric_columns
from attrition.functions.parsing import to_double_column
from attrition.functions.sql_text import literal_array, quote
from attrition.operators.lookback import get_measure_columns
from attrition.operators.order_statistics import (
    long_form,
    compute_order_statistics,
    get_quantile_ranks,
)
from attrition.operators.records import union_by_name
from attrition.operators.sketches import sketch_quantiles
from attrition.operators.statistics import MODE_EXPR, count_values
from attrition.runtime import materialize, create_small_dataframe

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
QUANTILES = {"q05": 0.05, **QUARTILES, "q95": 0.95}


def compute_measure_statistics(
    logs: Iterable[DataFrame], quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute the count, mean, mode and exact quantiles of every measure in the logs.

    Each log is scanned once to count its distinct values; all statistics are derived from those counts.
    """
    measure_names, long_df = _unpivot_measures(logs)
    counts_df = materialize(count_values(long_df.filter("value IS NOT NULL")))
    report_df = _aggregate_per_series(
        counts_df,
        len(measure_names),
        quantiles,
        ["sum(value * rows) / sum(rows) AS mean", f"{MODE_EXPR} AS mode"],
    )
    return report_df.selectExpr(
        f"{literal_array(measure_names)}[series] AS measure",
        "value_count",
        "mean",
        "mode",
        *quantiles,
    )


def compute_approx_measure_quantiles(
    logs: Iterable[DataFrame],
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each measure's exact count, min and max and approximate quantiles in one pass with bounded memory."""
    measure_names, long_df = _unpivot_measures(logs)
    measures_df = create_small_dataframe(
        long_df.sparkSession, enumerate(measure_names), "series INT, measure STRING"
    )
    report_df = measures_df.join(
        sketch_quantiles(long_df, quantiles.values(), rank_error), "series", "left"
    )
    estimate_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    ]
    return report_df.selectExpr(
        "measure",
        "coalesce(value_count, 0) AS value_count",
        "min",
        *estimate_exprs,
        "max",
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    columns = numeric_columns(df)
    agg_exprs = [
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
        "min(value) AS min",
        "max(value) AS max",
    ]
    report_df = _aggregate_per_series(
        long_form(df, columns), len(columns), QUARTILES, agg_exprs
    )
    return report_df.selectExpr(
        f"{literal_array(columns)}[series] AS column_name",
        "value_count",
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )


def compute_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-null count and the DataFrame's row and column counts."""
    counts_sql = ", ".join(f"count({quote(name)})" for name in df.columns)
    counts_df = df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
    return counts_df.selectExpr(
        "row_count", "posexplode(counts) AS (position, non_null)"
    ).selectExpr(
        f"{literal_array(df.columns)}[position] AS column_name",
        f"{literal_array(data_type for _, data_type in df.dtypes)}[position] AS data_type",
        "row_count",
        f"{len(df.columns)} AS column_count",
        "non_null",
    )


def compute_activity_trend(
    dataset: DataFrame, measures: Sequence[str], num_weeks: int
) -> DataFrame:
    """Compute the active player count and the mean and median of player means per measure, week and label."""
    columns = [
        f"{measure}_{week}" for measure in measures for week in range(1, num_weeks + 1)
    ]
    long_df = long_form(filter_labelled(dataset), columns, event=LABEL_COL)
    by_label_df = long_df.withColumn("series", expr("int(2 * series + events)"))
    agg_exprs = ["count(*) AS players", "avg(value) AS mean"]
    report_df = _aggregate_per_series(
        by_label_df, 2 * len(columns), {"median_value": 0.5}, agg_exprs
    )
    return report_df.filter("players > 0").selectExpr(
        f"{literal_array(measures)}[int(series div {2 * num_weeks})] AS measure",
        f"int(series div 2 % {num_weeks} + 1) AS week",
        f"series % 2 AS {LABEL_COL}",
        "players",
        "value_count AS active_players",
        "mean AS mean_value",
        "median_value",
    )


def _unpivot_measures(logs: Iterable[DataFrame]) -> tuple[list[str], DataFrame]:
    """Return all measure names and their values in long form, with one series per measure."""
    measure_names, long_dfs = [], []
    for log_df in logs:
        measures_df = log_df.select(
            *[
                to_double_column(log_df, name).alias(name)
                for name in get_measure_columns(log_df)
            ]
        )
        long_dfs.append(
            long_form(measures_df, measures_df.columns).withColumn(
                "series", col("series") + len(measure_names)
            )
        )
        measure_names += measures_df.columns
    return measure_names, union_by_name(long_dfs)


def _aggregate_per_series(
    long_df: DataFrame,
    series_count: int,
    quantiles: Mapping[str, float],
    agg_exprs: Sequence[str],
) -> DataFrame:
    """Return one row per series, including empty ones, with its `value_count`, exact quantiles and SQL aggregates."""
    order_stats = compute_order_statistics(
        long_df,
        series_count,
        lambda _, count, nulls: get_quantile_ranks(quantiles.values(), count),
    )
    quantiles_df = create_small_dataframe(
        long_df.sparkSession,
        [
            (series, stats.count, *map(stats.quantile, quantiles.values()))
            for series, stats in enumerate(order_stats)
        ],
        ", ".join(
            [
                "series INT",
                "value_count BIGINT",
                *[f"{name} DOUBLE" for name in quantiles],
            ]
        ),
    )
    return quantiles_df.join(
        long_df.groupBy("series").agg(*map(expr, agg_exprs)), "series", "left"
    )
