"""Balanced partitioning of a nearest-neighbour graph."""

import numpy as np
from numpy.random import Generator

from attrition.llm.arrays import run_lengths, run_starts

_SMOOTHING_STEPS = 30
_REFINEMENT_STEPS = 30


def balanced_partition(
    num_nodes: int,
    sources: np.ndarray,
    targets: np.ndarray,
    num_parts: int,
    imbalance: float,
    seed: int,
) -> np.ndarray:
    """Return a partition label for each node, keeping the edge cut small.

    Recursive spectral bisection produces equal-sized partitions. Refinement then moves nodes to the
    partition holding most of their neighbours, highest gain first, while it has capacity. No
    partition exceeds an even split by more than the fraction `imbalance`.
    """
    rng = np.random.default_rng(seed)
    sources, targets = np.append(sources, targets), np.append(targets, sources)
    labels = _bisect(num_nodes, sources, targets, num_parts, rng)
    capacity = int(np.ceil(num_nodes / num_parts) * (1 + imbalance))
    for _ in range(_REFINEMENT_STEPS):
        edge_counts = np.bincount(
            sources * num_parts + labels[targets], minlength=num_nodes * num_parts
        ).reshape(num_nodes, num_parts)
        best_parts = edge_counts.argmax(axis=1)
        gains = (
            edge_counts[np.arange(num_nodes), best_parts]
            - edge_counts[np.arange(num_nodes), labels]
        )
        # Move only a random subset per step, otherwise neighbours would keep swapping partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(num_nodes) < 0.5))
        candidates = candidates[
            np.lexsort((-gains[candidates], best_parts[candidates]))
        ]
        free_slots = capacity - np.bincount(labels, minlength=num_parts)
        accepted = candidates[
            _group_ranks_and_sizes(best_parts[candidates])[0]
            < free_slots[best_parts[candidates]]
        ]
        labels[accepted] = best_parts[accepted]
    return labels


def _bisect(
    num_nodes: int,
    sources: np.ndarray,
    targets: np.ndarray,
    num_parts: int,
    rng: Generator,
) -> np.ndarray:
    """Assign partition labels by recursive spectral bisection.

    Each node tracks a label range `[start, start + count)`, which is halved until one label remains.
    """
    start = np.zeros(num_nodes, np.int64)
    count = np.full(num_nodes, num_parts)
    while count.max(initial=1) > 1:
        is_internal = start[sources] == start[targets]
        sources = sources[is_internal]
        targets = targets[is_internal]
        # Repeatedly averaging random noise over neighbours leaves the graph's low-frequency components.
        values = rng.normal(size=num_nodes)
        degrees = np.bincount(sources, minlength=num_nodes) + 1
        for _ in range(_SMOOTHING_STEPS):
            values = (
                values + np.bincount(sources, values[targets], num_nodes)
            ) / degrees
        order = np.lexsort((values, start))
        lower_count = (count + 1) // 2
        is_upper = np.empty(num_nodes, bool)
        ranks, sizes = _group_ranks_and_sizes(start[order])
        is_upper[order] = ranks * count[order] >= sizes * lower_count[order]
        start = start + is_upper * lower_count
        count = np.where(is_upper, count - lower_count, lower_count)
    return start


def _group_ranks_and_sizes(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based rank within its group and that group's size. `groups` must be sorted."""
    starts = run_starts(groups)
    sizes = run_lengths(starts, len(groups))
    return np.arange(len(groups)) - np.repeat(starts, sizes), np.repeat(sizes, sizes)
