"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

Stored vectors are augmented with an extra coordinate so that they all have the same norm m. A query
q, with 0 in that coordinate, is then at squared distance |q|^2 + m^2 - 2 dot(q, x) from x, so the
nearest vector has the largest inner product and the triangle inequality applies.
"""

import io
from collections import deque
from typing import NamedTuple

import numpy as np

from attrition.llm.arrays import lengths_to_offsets, ranges
from attrition.llm.vectors import Block, top_k_pair_indices, pad_or_truncate

_LEAST = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max

# Pruning bounds are relaxed by this fraction of the vector norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6

# Small enough for a batch's vectors to stay in the CPU cache.
_PAIR_BATCH_SIZE = 512


class SearchHits(NamedTuple):
    """Query indices, stored vector indices and scores of the matches, plus the number of inner products computed."""

    queries: np.ndarray
    objects: np.ndarray
    scores: np.ndarray
    products: int


class MTree(NamedTuple):
    """An M-tree stored as flat arrays. Page p holds entries `pages[p]` up to `pages[p + 1]`, and page 0 is the root.

    Each entry references one of the `vectors` and stores its distance to the parent entry's vector.
    Routing entries also have a child page and a covering radius for their subtree. Leaf entries have child -1.
    """

    vectors: Block
    pages: np.ndarray
    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, vectors: Block, page_size: int) -> "MTree":
        """Bulk-load the tree top-down, splitting vectors by their nearest pivot until each group fits in a page."""
        squared_norms = _squared_norms(vectors.matrix)
        points = np.column_stack(
            (vectors.matrix, np.sqrt(squared_norms.max() - squared_norms))
        )
        pages = []
        pending = deque([(np.arange(len(points)), np.zeros(len(points)))])
        while pending:
            members, parent_distances = pending.popleft()
            if len(members) <= page_size:
                pages.append(
                    (
                        members,
                        parent_distances,
                        np.zeros(len(members)),
                        np.full(len(members), -1),
                    )
                )
                continue
            pivots, labels = _split_by_pivots(
                points[members], min(page_size, 2 * len(members) // page_size)
            )
            pivot_distances = np.linalg.norm(
                points[members] - points[members[pivots[labels]]], axis=1
            )
            subtrees = [
                (members[labels == label], pivot_distances[labels == label])
                for label in range(len(pivots))
            ]
            children = len(pages) + len(pending) + 1 + np.arange(len(pivots))
            pages.append(
                (
                    members[pivots],
                    parent_distances[pivots],
                    [distances.max() for _, distances in subtrees],
                    children,
                )
            )
            pending.extend(subtrees)
        return cls(
            vectors,
            lengths_to_offsets([len(page[0]) for page in pages]),
            *map(np.concatenate, zip(*pages)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "MTree":
        arrays = list(np.load(io.BytesIO(data)).values())
        return cls(Block(*arrays[: len(Block._fields)]), *arrays[len(Block._fields) :])

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *self.vectors, *self[1:])
        return buffer.getvalue()

    def search(self, queries: Block, k: int) -> SearchHits:
        """Return each query's top k matches by inner product, excluding its own row. Ties are broken by the smaller id.

        This is a best-first search: each query visits pages in order of their distance lower bound,
        until none can beat its k-th match. Each step is vectorized across all queries in the block.
        """
        query_matrix = pad_or_truncate(queries.matrix, self.vectors.matrix.shape[1])
        num_queries = len(queries.ids)
        sq_norm_sums = (
            _squared_norms(query_matrix) + _squared_norms(self.vectors.matrix).max()
        )
        sentinel = len(self.vectors.ids)
        best_objects = np.full((num_queries, k), sentinel)
        best_scores = np.full((num_queries, k), _LEAST)
        search_radii = np.full(num_queries, np.finfo(float).max)
        # Each row of `queue` is one query's priority queue.
        # `routing_distances` holds that query's distance to each page's parent routing entry.
        queue = np.full((num_queries, len(self.pages) - 1), np.inf)
        routing_distances = np.zeros((num_queries, len(self.pages) - 1))
        queue[:, 0], num_products = 0, 0

        while True:
            pages = queue.argmin(axis=1)
            active = np.flatnonzero(
                queue[np.arange(num_queries), pages] <= search_radii
            )
            if not len(active):
                break
            pages = pages[active]
            queue[active, pages] = np.inf
            sizes = self.pages[pages + 1] - self.pages[pages]
            query_idx = np.repeat(active, sizes)
            entries = ranges(self.pages[pages], sizes)

            # Prune entries using the stored parent distances before computing any inner products.
            lower_bounds = np.abs(
                np.repeat(routing_distances[active, pages], sizes)
                - self.parent_distances[entries]
            )
            in_range = lower_bounds - self.radii[entries] <= search_radii[query_idx]
            query_idx = query_idx[in_range]
            entries = entries[in_range]
            objects = self.objects[entries]
            children = self.children[entries]
            scores, distances = _score_pairs(
                query_matrix,
                query_idx,
                self.vectors.matrix,
                objects,
                sq_norm_sums[query_idx],
            )
            num_products += len(entries)

            is_routing = children >= 0
            queue[query_idx[is_routing], children[is_routing]] = (
                distances - self.radii[entries]
            )[is_routing]
            routing_distances[query_idx[is_routing], children[is_routing]] = distances[
                is_routing
            ]

            is_hit = (
                ~is_routing
                & (scores >= best_scores[query_idx, -1])
                & ~queries.is_same_row(query_idx, self.vectors, objects)
            )
            updated = np.unique(query_idx[is_hit])
            objects = np.append(best_objects[updated], objects[is_hit])
            scores = np.append(best_scores[updated], scores[is_hit])
            top_idx = top_k_pair_indices(
                np.append(np.repeat(updated, k), query_idx[is_hit]), objects, scores, k
            ).reshape(-1, k)
            best_objects[updated], best_scores[updated] = (
                objects[top_idx],
                scores[top_idx],
            )
            filled = updated[best_scores[updated, -1] > _LEAST]
            search_radii[filled] = _scores_to_distances(
                best_scores[filled, -1], sq_norm_sums[filled]
            ) + _TOLERANCE * np.sqrt(sq_norm_sums[filled])

        is_match = best_objects != sentinel
        return SearchHits(
            is_match.nonzero()[0],
            best_objects[is_match],
            best_scores[is_match],
            num_products,
        )


def _split_by_pivots(
    points: np.ndarray, max_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `max_pivots` pivots by farthest-first traversal and return them with each point's pivot label."""
    squared_norms = _squared_norms(points)
    pivots = []
    labels = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), np.inf)
    while len(pivots) < max_pivots and min_distances.max() > 0:
        pivots.append(pivot := min_distances.argmax())
        distances = squared_norms + squared_norms[pivot] - 2 * points @ points[pivot]
        distances[pivot] = -np.inf
        labels[distances < min_distances] = len(pivots) - 1
        min_distances = np.minimum(min_distances, distances)
    if np.bincount(labels).max() <= 0.9 * len(points):
        return np.array(pivots), labels
    # Distance barely separates these points, so fall back to an even split to keep the tree shallow.
    labels = np.arange(len(points)) * max_pivots // len(points)
    return np.searchsorted(labels, np.arange(max_pivots)), labels


def _score_pairs(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
    sq_norm_sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inner products of the indexed row pairs, clipped to int64, and the corresponding distances."""
    if sq_norm_sums.max(initial=0) < _MOST:
        scores = np.empty(len(query_idx), np.int64)
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], axis=0),
                vectors.take(vector_idx[batch], axis=0),
            )
        return scores, _scores_to_distances(scores, sq_norm_sums)
    bigint_scores = (
        queries[query_idx].astype(object) * vectors[vector_idx].astype(object)
    ).sum(axis=1)
    return np.clip(bigint_scores, _LEAST, _MOST).astype(np.int64), _scores_to_distances(
        bigint_scores.astype(float), sq_norm_sums
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _scores_to_distances(scores: np.ndarray, sq_norm_sums: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * scores, 0))
