"""Feature vector utilities: partitioning for model fitting and Arrow/NumPy conversion inside tasks."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, posexplode

from attrition.columns import USER_ID_COL, VECTOR_COL
from attrition.functions.sql_text import double_array_sql, quote
from attrition.runtime import materialize

ROWS_PER_TASK_SETTING = "spark.attrition.fitRowsPerTask"
DEFAULT_ROWS_PER_TASK = 10_000

# By default, a fit uses at most this many tasks until they reach the row limit, then multiples of that number.
_FIT_TASKS, _MOST_ROWS_PER_TASK = 24, 1_000_000

# Up to this many partitions, partial sums are collected and added on the driver to avoid a shuffle.
_SMALL_PARTITION_COUNT = 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with NaN for null elements."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(values: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a byte matrix."""
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8).reshape(len(values), -1)


def from_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert the rows of a byte matrix to a binary column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def sum_over_features(
    features: Sequence[str], compute_terms: Callable[[int, np.ndarray], np.ndarray]
) -> Column:
    """Return an array of sums per row, accumulated in feature order. All sums are null if any feature is null.

    `compute_terms` takes a feature's index and its values in a batch, and returns one row of terms for each sum.
    """

    @arrow_udf("array<double>")
    def sum_terms(vectors: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore", over="ignore"):
            sums = sum(
                compute_terms(index, values)
                for index, values in enumerate(to_matrix(vectors).T.copy())
            ).T
        has_nulls = (
            vectors.flatten()
            .is_null()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), -1)
            .any(axis=1)
        )
        return from_matrix(np.ma.array(sums, mask=has_nulls.repeat(sums.shape[1])))

    return sum_terms(expr(double_array_sql(features)))


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_func` to every Arrow batch and sum the resulting fixed-shape arrays in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_func(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield pa.record_batch({"partial": from_matrix(partial_sum.reshape(1, -1))})

    partial_sums_df = df.mapInArrow(sum_partition, "partial ARRAY<DOUBLE>")
    total = np.zeros(shape)
    if df.rdd.getNumPartitions() <= _SMALL_PARTITION_COUNT:
        partial_sums = partial_sums_df.toArrow()["partial"]
        return (
            to_matrix(partial_sums).sum(axis=0).reshape(shape)
            if len(partial_sums)
            else total
        )
    element_sums = (
        partial_sums_df.select(posexplode("partial"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    total.flat[element_sums["pos"].to_numpy()] = element_sums["total"].to_numpy()
    return total


def checkpoint_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Checkpoint `row_count` rows for an iterative fit, with deterministic partitioning and row order.

    MLlib samples by partition and position, so this ensures the same data produces the same model.
    A fit runs hundreds of jobs, and every task adds scheduling and result-fetching overhead. Partitions
    therefore grow in size before they grow in number for large datasets. On clusters where that would
    leave cores idle, set `spark.attrition.fitRowsPerTask` to use a fixed partition size instead.
    """
    if rows_per_task := df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, None):
        num_partitions = row_count // int(rows_per_task) + 1
    else:
        max_partitions = _FIT_TASKS * math.ceil(
            max(row_count, 1) / (_FIT_TASKS * _MOST_ROWS_PER_TASK)
        )
        num_partitions = min(row_count // DEFAULT_ROWS_PER_TASK + 1, max_partitions)
    return materialize(
        df.repartition(num_partitions, USER_ID_COL).sortWithinPartitions(USER_ID_COL)
    )


def expand_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature array with one named column per feature."""
    other_cols = [quote(name) for name in df.columns if name != VECTOR_COL]
    return df.selectExpr(
        *other_cols,
        *[
            f"{VECTOR_COL}[{index}] AS {quote(name)}"
            for index, name in enumerate(features)
        ],
    )
