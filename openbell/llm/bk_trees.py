"""Vectorised BK-trees over 64-bit fingerprints, with many trees stored in the same flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, every value
within ``radius`` of a query lies under an edge whose key is within ``radius`` of the query's own
distance to that node.
"""

from collections.abc import Iterator

import numpy as np

from openbell.llm.arrays import concat_ranges

# Edge keys sort by parent and then distance; the stride between parents exceeds any distance plus radius.
_KEYS_PER_NODE = 256
_VISITS_AT_ONCE = 2**16


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of ``values``, level by level, rooted at the segment's first value.

    Each segment must be non-empty and free of duplicates. Returns each value's index minus its parent's
    index, which is 0 for a root.
    """
    indices = np.arange(len(values))
    parents = np.repeat(offsets[:-1], np.diff(offsets)).astype(np.int64)
    pending = np.flatnonzero(parents != indices)
    while len(pending):
        edge_keys = parents[pending] * _KEYS_PER_NODE + np.bitwise_count(
            values[pending] ^ values[parents[pending]]
        )
        _, first_indices, edge_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_ids]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return indices - parents


def search(
    values: np.ndarray,
    parent_deltas: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, value indices) for matches within Hamming distance ``radius``.

    Each query searches the tree given by its entry in ``roots``.
    """
    children = np.flatnonzero(parent_deltas)
    parents = children - parent_deltas[children]
    edge_keys = parents * _KEYS_PER_NODE + np.bitwise_count(
        values[children] ^ values[parents]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    stack = [(np.arange(len(queries)), roots.astype(np.int64))]
    while stack:
        query_indices, nodes = stack.pop()
        if len(query_indices) > _VISITS_AT_ONCE:
            stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
        elif len(query_indices):
            distances = np.bitwise_count(queries[query_indices] ^ values[nodes])
            yield query_indices[distances <= radius], nodes[distances <= radius]
            query_keys = nodes * _KEYS_PER_NODE + distances
            edge_starts = np.searchsorted(edge_keys, query_keys - radius)
            edge_counts = (
                np.searchsorted(edge_keys, query_keys + radius, "right") - edge_starts
            )
            stack.append(
                (
                    np.repeat(query_indices, edge_counts),
                    children[concat_ranges(edge_starts, edge_counts)],
                )
            )
