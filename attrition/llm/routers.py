"""A two-level hierarchy of small neural networks that routes vectors to vector index partitions."""

from dataclasses import dataclass

import numpy as np

from attrition.llm.arrays import lengths_to_offsets
from attrition.llm.network import Network
from attrition.llm.vectors import pad_or_truncate

# Constant network for a region with only one partition.
SINGLE_PARTITION_NETWORK = Network.constant(1, [0.0])


@dataclass(frozen=True)
class Router:
    """Routes a vector in two steps: `top` predicts a region, then that region's network predicts a partition.

    Partitions are numbered consecutively from 0 across regions. Routing depends only on a vector's direction.
    """

    top: Network
    regions: tuple[Network, ...]

    @classmethod
    def flat(cls, top: Network) -> "Router":
        """Create a router with one partition per region."""
        return cls(top, (SINGLE_PARTITION_NETWORK,) * len(top.output_biases))

    @property
    def partitions(self) -> int:
        return int(self._first_partitions()[-1])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        region_ids = self.top.logits(_prepare_inputs(self.top, vectors)).argmax(axis=1)
        partition_ids = self._first_partitions()[region_ids]
        for region_id in np.unique(region_ids):
            network = self.regions[region_id]
            in_region = region_ids == region_id
            partition_ids[in_region] += network.logits(
                _prepare_inputs(network, vectors[in_region])
            ).argmax(axis=1)
        return partition_ids

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending joint probability, P(region) * P(partition | region)."""
        top_log_probs, *partition_log_probs = (
            network.log_probabilities(_prepare_inputs(network, vectors))
            for network in (self.top, *self.regions)
        )
        joint_log_probs = np.hstack(
            [
                top_log_probs[:, [region_id]] + log_probs
                for region_id, log_probs in enumerate(partition_log_probs)
            ]
        )
        return np.argsort(-joint_log_probs, axis=1, kind="stable")

    def _first_partitions(self) -> np.ndarray:
        return lengths_to_offsets(
            [len(network.output_biases) for network in self.regions]
        )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows stay zero."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _prepare_inputs(network: Network, vectors: np.ndarray) -> np.ndarray:
    return normalize_rows(pad_or_truncate(vectors, len(network.hidden_weights)))
