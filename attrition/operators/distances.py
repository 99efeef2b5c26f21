"""Nearest-neighbour search over the rows of matrices that fit in one task's memory.

A matrix product ranks pairs in the same order as their distance. Because of rounding error, it is
only used to shortlist candidates, whose distances are then computed directly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Safely above the relative rounding error of a dot product of a few thousand terms.
ROUNDING_TOLERANCE = 1e-11

_QUERY_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 4096

# A single-precision product of this shape stays in the CPU cache while it is filtered.
_PRODUCT_ROWS, _PRODUCT_COLUMNS = 512, 384

# Parallel arrays of query indices, neighbour indices and distances.
NeighbourPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_candidates(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> NeighbourPairs:
    """Return each query's `count` nearest candidates, which minimise |c|^2 / 2 - q.c. Ties go to the lower index."""
    origin = candidates.mean(axis=0)
    half_norms = ((candidates - origin) ** 2).sum(axis=1) / 2
    factors = np.vstack([(origin - candidates).T, half_norms])
    tie_breaker = np.arange(len(candidates))
    buffer = np.empty((_QUERY_BATCH_SIZE, len(candidates)))
    parts = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        scores = np.matmul(
            np.column_stack([batch - origin, np.ones(len(batch))]),
            factors,
            out=buffer[: len(batch)],
        )
        error_margin = ROUNDING_TOLERANCE * (
            half_norms.max() + ((batch - origin) ** 2).sum(axis=1)
        )
        query_idx, candidate_idx = _marked(
            scores <= (_top_k_lower_bound(scores, count) + error_margin)[:, None]
        )
        parts.append(
            _select_top_k(
                _compute_pair_distances(
                    queries, start + query_idx, candidates, candidate_idx
                ),
                tie_breaker,
                count,
            )
        )
    return _concat_pairs(parts)


def nearest_within(points: np.ndarray, count: int) -> NeighbourPairs:
    """Return each point's `count` nearest neighbours, including itself. Ties go to the lower index.

    Each half is searched recursively, which gives the search radii for comparing the two halves.
    Only small slices are ever copied in double precision.
    """
    if len(points) <= max(_ROW_BATCH_SIZE // 2, 2 * count):
        return nearest_candidates(points, points, count)
    split = len(points) // 2
    tie_breaker = np.arange(len(points))
    query_idx, neighbour_idx, distances = nearest_within(points[split:], count)
    within_pairs = _concat_pairs(
        [
            nearest_within(points[:split], count),
            (split + query_idx, split + neighbour_idx, distances),
        ]
    )
    cross_pairs = nearest_across_split(
        points, within_pairs[2][count - 1 :: count], split, pa.array(tie_breaker), count
    )
    return _select_top_k(_concat_pairs([within_pairs, cross_pairs]), tie_breaker, count)


def nearest_across_split(
    points: np.ndarray, radii: np.ndarray, split: int, ids: pa.Array, count: int
) -> NeighbourPairs:
    """Return each point's nearest neighbours within its radius on the other side of `split`. Ties go to the smaller id.

    One matrix product covers both directions, and a radius shrinks once `count` points are found within it.
    Pairs whose binary features alone put them outside both radii are pruned before the product.
    """
    origin = points.mean(axis=0)
    tie_breaker = pc.rank(ids).to_numpy()
    scale = (
        np.maximum(points.max(axis=0) - origin, origin - points.min(axis=0)).max()
        or 1.0
    )
    left = _to_augmented_vectors(points[:split], origin, scale)
    right = _to_augmented_vectors(points[split:], origin, scale)
    right[:, :-2] *= -2
    right[:, [-2, -1]] = right[:, [-1, -2]]

    def to_threshold(radius: np.ndarray) -> np.ndarray:
        return (
            np.minimum(radius / scale, 1e15) ** 2 * (1 + 2.0**-20) + 1e-30
        ).astype(np.float32)

    radii, thresholds, parts, pending_count = (
        radii.copy(),
        to_threshold(radii),
        [(np.empty(0, int), np.empty(0, int), np.empty(0))],
        0,
    )
    for left_idx, right_idx, squared_bounds in _iter_block_products(
        left, right, iter_candidate_blocks(points, radii, split, _PRODUCT_ROWS)
    ):
        for source_idx, target_idx, bounds in (
            (left_idx, right_idx, squared_bounds),
            (right_idx, left_idx, squared_bounds.T),
        ):
            # Few points have a candidate within their radius, so filter on each row's minimum bound first.
            if len(
                active_rows := np.flatnonzero(
                    bounds.min(axis=1) <= thresholds[source_idx]
                )
            ):
                row_idx, column_idx = _marked(
                    bounds[active_rows] <= thresholds[source_idx[active_rows], None]
                )
                parts.append(
                    _compute_pair_distances(
                        points,
                        source_idx[active_rows[row_idx]],
                        points,
                        target_idx[column_idx],
                    )
                )
                pending_count += len(row_idx)
        if pending_count > count * len(points):
            query_idx, _, distances = top_k = _select_top_k(
                _concat_pairs(parts), tie_breaker, count
            )
            is_kth = _positions_in_runs(query_idx) == count - 1
            radii[query_idx[is_kth]], parts, pending_count = (
                distances[is_kth],
                [top_k],
                0,
            )
            thresholds = to_threshold(radii)
    return _select_top_k(_concat_pairs(parts), tie_breaker, count)


def iter_candidate_blocks(
    points: np.ndarray,
    radii: np.ndarray,
    split: int,
    block_size: int = _QUERY_BATCH_SIZE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of indices before `split`, each with the indices from `split` on that may be within either side's radius.

    Each binary feature in which two points differ adds 1 to their squared distance. Points are sorted by
    these features and by radius, so one bound covers a whole block. Radii may shrink between blocks.
    """
    bitmasks = _pack_binary_features(points)
    order = np.lexsort((radii[:split], bitmasks[:split]))
    for start in range(0, split, block_size):
        block = order[start : start + block_size]
        common_bits = ~np.bitwise_or.reduce(bitmasks[block] ^ bitmasks[block[0]])
        mismatches = np.bitwise_count(
            (bitmasks[split:] ^ bitmasks[block[0]]) & common_bits
        )
        squared_radii = np.maximum(radii[split:], radii[block].max()) ** 2 * (
            1 + ROUNDING_TOLERANCE
        )
        yield block, split + np.flatnonzero(mismatches <= squared_radii)


def _to_augmented_vectors(
    points: np.ndarray, origin: np.ndarray, scale: float
) -> np.ndarray:
    """Centre the points on `origin`, divide by `scale`, and append each point's squared norm and a 1.

    Single precision is twice as fast. The squared norms are reduced by more than its rounding error,
    so the resulting squared distances are lower bounds.
    """
    augmented = np.ones((len(points), points.shape[1] + 2), np.float32)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        augmented[batch, :-2] = scaled = (points[batch] - origin) / scale
        augmented[batch, -2] = (scaled**2).sum(axis=1) * (
            1 - (points.shape[1] + 8) * 2.0**-22
        )
    return augmented


def _iter_block_products(
    left: np.ndarray, right: np.ndarray, blocks: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block, a chunk of its candidates and their matrix product, which the next iteration overwrites."""
    buffer = np.empty(_PRODUCT_ROWS * _PRODUCT_COLUMNS, np.float32)
    for block, candidate_idx in blocks:
        rows = left[block]
        for start in range(0, len(candidate_idx), _PRODUCT_COLUMNS):
            chunk = candidate_idx[start : start + _PRODUCT_COLUMNS]
            product = buffer[: len(block) * len(chunk)].reshape(len(block), len(chunk))
            yield block, chunk, np.matmul(
                rows, right.take(chunk - len(left), axis=0).T, out=product
            )


def _pack_binary_features(points: np.ndarray) -> np.ndarray:
    """Pack each point's first 64 binary features into a bitmask. Ignoring the rest only loosens the bound."""
    columns = np.flatnonzero(((points == 0) | (points == 1)).all(axis=0))[:64]
    return points[:, columns].astype(np.uint64) @ (
        1 << np.arange(len(columns), dtype=np.uint64)
    )


def _marked(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _compute_pair_distances(
    left: np.ndarray, query_idx: np.ndarray, right: np.ndarray, other: np.ndarray
) -> NeighbourPairs:
    chunks = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) // _ROW_BATCH_SIZE
    )
    diffs = (left[query_idx[chunk]] - right[other[chunk]] for chunk in chunks)
    return (
        query_idx,
        other,
        np.concatenate([np.linalg.norm(diff, axis=1) for diff in diffs]),
    )


def _select_top_k(
    pairs: NeighbourPairs, tie_breaker: np.ndarray, count: int
) -> NeighbourPairs:
    query_idx, neighbour_idx, distances = pairs
    order = np.lexsort((tie_breaker[neighbour_idx], distances, query_idx))
    order = order[_positions_in_runs(query_idx[order]) < count]
    return query_idx[order], neighbour_idx[order], distances[order]


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _concat_pairs(parts: list[NeighbourPairs]) -> NeighbourPairs:
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a per-row threshold with at least `count` scores at or below it. This is cheaper than an exact top-k."""
    num_groups = min(scores.shape[1], 64 * count)
    truncated_scores = scores[:, : scores.shape[1] // num_groups * num_groups]
    minima = truncated_scores.reshape(len(scores), -1, num_groups).min(axis=1)
    return np.sort(minima, axis=1)[:, min(count, num_groups) - 1]
