"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from attrition import cli
from attrition.sources.tables import SCHEMAS


def run(spark, *argv) -> None:
    """Run a CLI command in the given Spark session."""
    args = cli.build_parser().parse_args(list(map(str, argv)))
    args.job(spark, args)


def read_part_files(directory: Path, separator: str = ";") -> pd.DataFrame:
    options = {"sep": separator, "dtype": {"user_id": str}, "na_values": ["\\N"]}
    return pd.concat(
        pd.read_csv(part_file, **options) for part_file in directory.glob("part-*")
    )


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_queries_concurrently(
    queries: Iterable[Callable], spark: SparkSession, data_dir: str
) -> Callable[[Callable], pa.Table]:
    """Run queries in a thread pool and return a function that gets a query's result or re-raises its exception."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }
    return lambda query: futures[query].result()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    _assert_rows_close(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows in any order, with a tolerance for floating-point values."""
    _assert_rows_close(df.collect(), expected)


def collect_column(df: DataFrame, column: str, order: str = "user_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (churned, retained) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def compute_logistic_margins(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Fit an L2-regularised logistic regression on labelled players and return the margins of all players."""
    design_matrix = features.assign(intercept=1.0)
    x_train = design_matrix[labels.notna()].to_numpy()
    y_train = labels.dropna().to_numpy()
    weights = np.zeros(design_matrix.shape[1])
    l2_penalty = np.append(np.ones(features.shape[1]), 0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (p * (1 - p)) @ x_train + np.diag(l2_penalty)
        weights -= np.linalg.solve(
            hessian, (p - y_train) @ x_train + l2_penalty * weights
        )
    return design_matrix @ weights


def load_feature_matrix(sql: str, data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return features and labels indexed by player, pivoted from a query with one row per player and feature."""
    long_df = run_duckdb_sql(sql, data_dir).to_pandas()
    features = long_df.pivot(index="user_id", columns="feature", values="value")
    return features, long_df.groupby("user_id").is_churned.first()


def _assert_rows_close(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(found, expected) -> bool:
    if isinstance(found, tuple | list) and isinstance(expected, tuple | list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(expected) and found == expected
