"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), stored as two arrays so that it fits in a row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardmill.llm.arrays import expand_ranges

# Each node has one child slot per Hamming distance from 0 to 64.
_SLOTS_PER_NODE = 65


class BKTree(NamedTuple):
    """`nodes` is in breadth-first order. `slots` is sorted, and `slots[i]` is 65 * parent + distance for node `i + 1`."""

    nodes: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree level by level from a non-empty array of distinct fingerprints."""
        nodes = fingerprints[:1]
        slots = np.zeros(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            target_slots = parents * _SLOTS_PER_NODE + hamming_distance(
                pending, nodes[parents]
            )
            new_slots, inserted_idx, child_idx = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_idx, inserted_idx)
            nodes = np.concatenate([nodes, pending[inserted_idx]])
            slots = np.concatenate([slots, new_slots])
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, slots)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within Hamming distance `radius`, as two parallel arrays.

        By the triangle inequality, a query at distance d from a node only needs edges d - radius to d + radius.
        """
        matches = []
        node_idx = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming_distance(queries, self.nodes[node_idx])
            is_match = distances <= radius
            matches.append(
                np.stack([queries[is_match], self.nodes[node_idx[is_match]]])
            )
            start = np.searchsorted(
                self.slots,
                node_idx * _SLOTS_PER_NODE + np.maximum(distances - radius, 0),
            )
            end = np.searchsorted(
                self.slots,
                node_idx * _SLOTS_PER_NODE
                + np.minimum(distances + radius + 1, _SLOTS_PER_NODE),
            )
            query_idx, node_idx = expand_ranges(start + 1, end + 1)
            queries = queries[query_idx]
        return tuple(np.hstack(matches))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
