"""Shared vector search utilities: input filtering, blocking and top-k ranking."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    forall,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from attrition.llm.arrays import run_lengths, run_starts, mix64
from attrition.runtime import materialize

QUERY_BLOCK_ROWS = 1024


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` as a `vector` of doubles, and a unique `row` id to distinguish duplicate rows.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns
    are ignored. The searches take their candidates, and usually their queries, from this DataFrame.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return materialize(valid_vectors.withColumn("row", monotonically_increasing_id()))


def group_into_blocks(
    vectors: DataFrame, output_col: str, num_blocks: Column | int, *keys: str
) -> DataFrame:
    """Hash-partition each key's vectors into `num_blocks` blocks, and collect each block into `output_col`."""
    grouped = vectors.groupBy(
        *keys, pmod(xxhash64("row"), num_blocks).alias(f"{output_col}_block")
    )
    return grouped.agg(
        collect_list(struct("vec_id", "row", "vector")).alias(output_col)
    )


class Block(NamedTuple):
    """A block of vectors sorted by ascending id, so that ties are broken by position."""

    ids: np.ndarray
    rows: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Block":
        vectors = pa.RecordBatch.from_struct_array(vectors).sort_by(
            [("vec_id", "ascending"), ("row", "ascending")]
        )
        return cls(
            vectors["vec_id"].to_numpy(),
            vectors["row"].to_numpy(),
            as_matrix(vectors["vector"]),
        )

    def is_same_row(
        self, indices: np.ndarray, other: "Block", other_indices: np.ndarray
    ) -> np.ndarray:
        return (self.rows[indices] == other.rows[other_indices]) & (
            self.ids[indices] == other.ids[other_indices]
        )

    def first_copies(self, max_copies: int) -> np.ndarray:
        """Return the sorted indices of the first `max_copies` copies of each vector; later copies lose every tie."""
        bits = self.matrix.view(np.uint64)
        order = np.argsort(
            mix64(bits + np.arange(bits.shape[1], dtype=np.uint64)).sum(axis=1),
            kind="stable",
        )
        return np.sort(order[_positions_in_runs(*bits[order].T) < max_copies])


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad the rows to `width`, preserving their inner products with any vector of that width."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def top_k_pair_indices(
    queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k highest-scoring pairs, ordered by query and then by descending score."""
    order = np.lexsort((-candidates, scores, -queries))[::-1]
    return order[_positions_in_runs(queries[order]) < k]


def rank_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Return the top k rows by score per `query_row`, with their `rank`. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    return scored_pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    starts = run_starts(*columns)
    num_rows = len(columns[0])
    return np.arange(num_rows) - np.repeat(starts, run_lengths(starts, num_rows))
