"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two arrays and traversed breadth-first."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import concat_ranges

# Hamming distances range from 0 to 64 inclusive.
_NUM_DISTANCES = 65
# Number of probes searched together. The frontier is bounded by this value times the tree size.
_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BKTree:
    """BK-tree with ``nodes`` in breadth-first order. A node has at most one child per Hamming distance.

    ``edges[i]`` points to node ``i + 1`` and is encoded as ``65 * parent + distance``, so ``edges`` is sorted.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @staticmethod
    def build(fingerprints: np.ndarray) -> "BKTree":
        """Build a tree equivalent to inserting the unsigned fingerprints sequentially."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse_idx, first_idx)
            nodes = np.concatenate([nodes, pending[first_idx]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_idx)
        return BKTree(nodes, edges.astype(np.int32))

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices into ``probes`` and ``nodes`` for pairs within Hamming distance ``radius``.

        By the triangle inequality, a probe at distance d from a node only needs to follow the edges
        labelled d - radius to d + radius.
        """
        first_child = 1 + np.searchsorted(
            self.edges, np.arange(len(self.nodes) * _NUM_DISTANCES + 1, dtype=np.int32)
        )
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node_idx = np.zeros(len(probe_idx), np.int64)
            while len(probe_idx):
                distance = np.bitwise_count(
                    probes[probe_idx] ^ self.nodes[node_idx]
                ).astype(np.int64)
                is_match = distance <= radius
                yield probe_idx[is_match], node_idx[is_match]
                low = first_child[
                    node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
                ]
                high = first_child[
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                probe_idx = np.repeat(probe_idx, high - low)
                node_idx = concat_ranges(low, high - low)
