"""Partition feature space into Voronoi cells around k-means centroids to prune nearest-neighbour searches."""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number

from attrition.columns import USER_ID_COL, VECTOR_COL
from attrition.functions.draws import random_bits
from attrition.operators.distances import ROUNDING_TOLERANCE
from attrition.operators.records import sample_by_hash
from attrition.operators.vectors import from_matrix, sum_over_batches, to_matrix

logger = logging.getLogger(__name__)

# Limits the broadcast size: 20 MB of centroids at 77 features.
MAX_CELLS = 32_768
NUM_PROBE_POINTS = 256

_DISTANCE_BATCH_SIZE = 1_000_000
_KMEANS_ITERATIONS = 3


class VoronoiCells:
    """An index of about `count` cells over a materialized `points_df` with `user_id` and `vector` columns.

    Each point belongs to the cell of its nearest centroid. Centroids are initialised from a hash-based
    sample of players, so the cells don't depend on partitioning or row order. The centroids are
    broadcast, so a `count` above `max_cells` raises a `ValueError`.
    """

    def __init__(
        self, points_df: DataFrame, count: int, seed: int, max_cells: int = MAX_CELLS
    ):
        if count > max_cells:
            raise ValueError(
                f"{count} cells are more than the {max_cells} allowed; raise max_cells or cell_rows"
            )
        self._points = points_df.select(USER_ID_COL, VECTOR_COL)
        self._seed = seed
        centroids = self._pick(count, "centre")
        for _ in range(_KMEANS_ITERATIONS):
            centroids = _update_centroids(points_df.select(VECTOR_COL), centroids)
        self._centres = points_df.sparkSession.sparkContext.broadcast(
            np.unique(centroids, axis=0)
        )
        self._routed = self._points.withColumn(
            "cells", lit(None).cast("array<int>")
        ).schema

    def nearest(self, count: int) -> DataFrame:
        """Return each point with its `count` nearest `cells`, ordered by distance so its own cell is first."""
        centroids_bc = self._centres

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sq_distances in _iter_centroid_distances(
                batches, centroids_bc.value
            ):
                sorted_cells = np.argsort(sq_distances, axis=1, kind="stable")
                yield batch.append_column(
                    "cells", from_matrix(sorted_cells[:, :count].astype(np.int32))
                )

        return self._points.mapInArrow(assign_cells, self._routed)

    def within_reach(self, assigned_df: DataFrame) -> DataFrame:
        """Replace each point's `cells` with the unvisited cells that may contain a neighbour within its `radius`.

        Every other cell lies beyond the hyperplane bisecting its centroid and the point's own centroid.
        The distance from the point to that hyperplane is (d(other)^2 - d(own)^2) / (2 * d(own, other)).
        """
        centroids_bc = self._centres

        def find_candidate_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sq_distances in _iter_centroid_distances(
                batches, centroids_bc.value
            ):
                visited = to_matrix(batch["cells"])
                radius = batch["radius"].to_numpy()[:, None]
                sq_distance_diffs = sq_distances - np.take_along_axis(
                    sq_distances, visited[:, :1], axis=1
                )
                epsilon = (
                    ROUNDING_TOLERANCE * sq_distances.max(axis=1, keepdims=True)
                    + np.finfo(float).tiny
                )
                centroid_distances = np.sqrt(
                    _squared_distances(
                        centroids_bc.value[visited[:, 0]], centroids_bc.value
                    )
                    + epsilon
                )
                is_candidate = (
                    sq_distance_diffs <= 2 * centroid_distances * radius + epsilon
                )
                np.put_along_axis(is_candidate, visited, False, axis=1)
                offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(
                    np.int32
                )
                cells = pa.ListArray.from_arrays(
                    offsets, is_candidate.nonzero()[1].astype(np.int32)
                )
                yield batch.set_column(
                    batch.schema.get_field_index("cells"), "cells", cells
                )

        return assigned_df.mapInArrow(find_candidate_cells, assigned_df.schema)

    def enough_to_visit(
        self, k: int, tolerance: float, num_queries: int = NUM_PROBE_POINTS
    ) -> int:
        """Estimate how many cells to search to keep the relative error in mean neighbour distance within `tolerance`.

        A single pass finds the neighbours of randomly sampled query points when searching 1, 2, 4, ... and all cells.
        Returns the smallest of these budgets whose mean error plus four standard errors is within the tolerance.
        """
        centroids_bc = self._centres
        queries = self._pick(num_queries, "scout")
        budgets = [
            2**power for power in range((len(centroids_bc.value) - 1).bit_length() + 1)
        ]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_ranks = (
                _squared_distances(queries, centroids_bc.value)
                .argsort(axis=1)
                .argsort(axis=1)
            )
            top_k = np.full((len(budgets), len(queries), k + 1), np.inf)
            for batch, sq_distances in _iter_centroid_distances(
                batches, centroids_bc.value
            ):
                query_sq_distances = _squared_distances(
                    queries, to_matrix(batch[VECTOR_COL])
                )
                point_cell_ranks = cell_ranks[:, sq_distances.argmin(axis=1)]
                for budget_idx, budget in enumerate(budgets):
                    candidates = np.hstack(
                        [
                            top_k[budget_idx],
                            np.where(
                                point_cell_ranks < budget, query_sq_distances, np.inf
                            ),
                        ]
                    )
                    top_k[budget_idx] = np.partition(candidates, k, axis=1)[:, : k + 1]
            budget_idx, query_idx, _ = finite_idx = np.isfinite(top_k).nonzero()
            yield pa.record_batch(
                {
                    "budget": np.take(budgets, budget_idx),
                    "scout": query_idx,
                    "distance": np.sqrt(top_k[finite_idx]),
                }
            )

        # Rank 1 is skipped because each query point's nearest match is itself.
        rank = row_number().over(
            Window.partitionBy("budget", "scout").orderBy("distance")
        )
        candidates_df = self._points.mapInArrow(
            search_partition, "budget BIGINT, scout BIGINT, distance DOUBLE"
        )
        neighbours_df = candidates_df.withColumn("rank", rank).filter(
            col("rank").between(2, k + 1)
        )
        mean_distances = np.full((len(budgets), len(queries)), np.nan)
        stats_df = neighbours_df.groupBy("budget", "scout").agg(
            avg("distance"), F.count("*").alias("found")
        )
        for budget, query_idx, mean_distance, _ in stats_df.filter(
            col("found") == k
        ).collect():
            mean_distances[budgets.index(budget), query_idx] = mean_distance
        # Points with fewer than k neighbours fall back to an exact search, so their error is zero.
        errors = np.nan_to_num(mean_distances - mean_distances[-1])
        exact_mean = np.nan_to_num(mean_distances[-1]).mean()
        selected_idx = (
            errors.mean(axis=1) + 4 * errors.std(axis=1) / len(queries) ** 0.5
            <= tolerance * exact_mean
        ).argmax()
        logger.info(
            "%d cells give neighbours %.3g beyond the true %.3g",
            budgets[selected_idx],
            errors[selected_idx].mean(),
            exact_mean,
        )
        return budgets[selected_idx]

    def _pick(self, count: int, salt: str) -> np.ndarray:
        sample_df = sample_by_hash(
            self._points, count, random_bits(self._seed, salt, USER_ID_COL)
        )
        return to_matrix(sample_df.toArrow().sort_by(USER_ID_COL)[VECTOR_COL])


def _update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for chunk, sq_distances in _iter_centroid_distances([batch], centroids):
            np.add.at(
                sums,
                sq_distances.argmin(axis=1),
                np.column_stack([np.ones(len(chunk)), to_matrix(chunk[VECTOR_COL])]),
            )
        return sums

    sums = sum_over_batches(vectors_df, sum_by_cell, shape)
    sums = sums[sums[:, 0] > 0]
    # Round to float32 to drop the low-order bits, which depend on summation order.
    return (sums[:, 1:] / sums[:, :1]).astype(np.float32).astype(float)


def _iter_centroid_distances(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of each batch with their squared distances to all centroids. Chunking bounds memory use."""
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // len(centroids))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _squared_distances(to_matrix(chunk[VECTOR_COL]), centroids)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    origin = right.mean(axis=0)
    left, right = left - origin, right - origin
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T,
        0.0,
    )
