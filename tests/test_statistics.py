"""Tests for quantiles, running totals, correlations and sketches, using NumPy and DuckDB as references."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from attrition.operators.order_statistics import long_form, compute_order_statistics
from attrition.operators.running_totals import with_row_index, with_prefix_sum
from attrition.operators.statistics import StatisticsSpec, summarise_columns
from attrition.plans import preparation, profiling
from attrition.plans.sql import expand_placeholders, load_sql
from attrition.runtime import create_small_dataframe
from tests.support import assert_rows_equal, run_duckdb_sql

EDGE_CASE_FLOATS = st.floats(1e9, 1e9 + 1e-3) | st.sampled_from(
    [0.0, -0.0, 1.0, 5e-324, None, float("nan")]
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_FLOATS | st.floats(), st.integers(0, 1)),
        min_size=20,
        max_size=80,
    )
)
def test_order_statistics_are_exact_for_arbitrary_floats(spark, rows):
    values_df = long_form(
        create_small_dataframe(spark, rows, "x DOUBLE, y INT"), ["x"], event="y"
    )
    (stats,) = compute_order_statistics(
        values_df, 1, lambda series, count, nulls: range(-1, count + 1), fan_out=4
    )
    valid_rows = sorted((x, y) for x, y in rows if x is not None and x == x)
    assert (stats.count, stats.nulls, len(stats.runs)) == (
        len(valid_rows),
        len(rows) - len(valid_rows),
        len(valid_rows),
    )
    for rank, (value, _) in enumerate(valid_rows):
        labels_below = [y for x, y in valid_rows if x < value]
        labels_tied = [y for x, y in valid_rows if x == value]
        assert stats.runs[rank] == (
            value,
            value,
            len(labels_below),
            len(labels_tied),
            sum(labels_below),
            sum(labels_tied),
        )


def test_filled_quantiles_match_quantiles_of_imputed_column(frame):
    rng = np.random.default_rng(0)
    probabilities = (0, 0.05, 0.5, 0.95, 1)
    nan_counts = (0, 3, 50, 97, 100)
    columns = {
        f"x{nan_count}": np.append(
            rng.normal(size=101 - nan_count), [np.nan] * nan_count
        )
        for nan_count in nan_counts
    }
    df = frame(", ".join(f"{name} DOUBLE" for name in columns), zip(*columns.values()))
    for name, summary in summarise_columns(
        df, dict.fromkeys(columns, StatisticsSpec(probabilities, probabilities))
    ).items():
        assert [summary.quantile(p) for p in probabilities] == pytest.approx(
            np.nanquantile(columns[name], probabilities)
        )
        for fill_value in (-9.0, 0.1, 9.0):
            expected = np.quantile(
                np.nan_to_num(columns[name], nan=fill_value), probabilities
            )
            assert [
                summary.filled_quantile(p, fill_value) for p in probabilities
            ] == pytest.approx(expected)


@pytest.mark.parametrize("rows", [[], [(None,)]])
@pytest.mark.parametrize("rank_error", [0.0, 0.01])
def test_empty_or_all_null_column_has_no_statistics(frame, rows, rank_error):
    summary = summarise_columns(
        frame("x DOUBLE", rows),
        {"x": StatisticsSpec((0.5,), mean=True, mode=True)},
        rank_error,
    )["x"]
    assert (summary.quantile(0.5), summary.mean, summary.mode, summary.nulls) == (
        None,
        None,
        None,
        len(rows),
    )


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(999, -1, -1, 5).select("id", (col("id") % 3 == 0).alias("third"))
    expected_sums = [(n, sum(range(n))) for n in range(1000)]
    assert_rows_equal(
        with_prefix_sum(df.select("id"), "sum", col("id"), ["id"]), expected_sums
    )
    expected_indices = [
        (n, n % 3 == 0, n // 3 if n % 3 == 0 else n - n // 3 - 1) for n in range(1000)
    ]
    assert_rows_equal(
        with_row_index(df, "position", ["id"], by=["third"]), expected_indices
    )


def assert_rank_within_tolerance(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=0)
    assert ((values < estimate) & ~is_equal).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert ((values < estimate) | is_equal).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def test_sketches_stay_within_rank_error_after_compression(spark):
    df = spark.range(1_000_003, numPartitions=20).selectExpr("id * 7919 % 1000003 AS x")
    probabilities = (0.01, 0.3333, 0.5, 0.95)
    summary = summarise_columns(
        df, {"x": StatisticsSpec(probabilities)}, rank_error=0.001
    )["x"]
    assert [summary.quantile(p) / 1_000_003 for p in probabilities] == pytest.approx(
        probabilities, abs=0.001
    )


def test_approx_quantiles_are_within_rank_error(spark, small_dir):
    values_by_measure = (
        run_duckdb_sql(load_sql("log_values"), small_dir)
        .to_pandas()
        .groupby("measure")
        .value
    )
    rows = profiling.approx_column_quantiles(spark, small_dir).collect()
    assert len(rows) == 13
    for row in rows:
        values = values_by_measure.get_group(row.measure).to_numpy()
        assert (row.value_count, row.min, row.max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in {
            "q05": 0.05,
            "q25": 0.25,
            "median": 0.5,
            "q75": 0.75,
            "q95": 0.95,
        }.items():
            assert_rank_within_tolerance(values, row[name], probability)


def test_approx_cleaning_statistics_are_within_rank_error(spark, small_dir):
    training_pdf = run_duckdb_sql(
        expand_placeholders("FROM {{numeric_values}} WHERE is_churned IS NOT NULL"),
        small_dir,
    ).to_pandas()
    values_by_feature = training_pdf.groupby("feature").value
    rows = preparation.approx_cleaning_statistics(spark, small_dir).collect()
    assert len(rows) == 76
    for row in rows:
        values = values_by_feature.get_group(row.column_name)
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert_rank_within_tolerance(values.dropna().to_numpy(), row.fill_value, 0.5)
        assert_rank_within_tolerance(
            values.fillna(row.fill_value).to_numpy(), row.upper_bound, 0.95
        )
