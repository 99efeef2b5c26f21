"""BK-trees over 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973)."""

from typing import NamedTuple

import numpy as np

from attrition.llm.arrays import ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order. The subtree under edge d holds a node's descendants at distance d.

    `edges` is sorted ascending. It holds `parent * 65 + distance` for each node, and -1 for the root.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build the tree level by level. The result is the same as inserting the distinct fingerprints sequentially."""
        pending = np.unique(fingerprints.view(np.uint64))
        nodes = pending[:1]
        edges = np.full(len(pending[:1]), -1)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, child_indices, subtree_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + subtree_indices, child_indices)
            nodes = np.append(nodes, pending[child_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, child_indices)
        return cls(nodes, edges.astype(np.int32))

    @classmethod
    def from_bytes(cls, data: bytes) -> "BKTree":
        num_nodes = len(data) // 12
        return cls(
            np.frombuffer(data, np.uint64, num_nodes),
            np.frombuffer(data, np.int32, num_nodes, 8 * num_nodes),
        )

    def to_bytes(self) -> bytes:
        return self.fingerprints.tobytes() + self.edges.tobytes()

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance `radius`.

        From a node at distance d, only the edges from d - radius to d + radius can lead to a match.
        """
        queries = queries.view(np.uint64)
        query_indices = np.arange(len(queries) if len(self.edges) else 0)
        nodes = np.zeros_like(query_indices)
        matches = [(query_indices[:0], nodes[:0])]
        while len(query_indices):
            distances = np.bitwise_count(
                queries[query_indices] ^ self.fingerprints[nodes]
            ).astype(np.int64)
            matches.append(
                (query_indices[distances <= radius], nodes[distances <= radius])
            )
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            query_indices = np.repeat(query_indices, ends - starts)
            nodes = ranges(starts, ends - starts)
        return tuple(map(np.concatenate, zip(*matches)))
