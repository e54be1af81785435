"""Batched construction and search of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and every node in that child's subtree is at that distance from
it. By the triangle inequality, a probe at distance d from a node can only have matches in subtrees with edge labels
from d - radius to d + radius.
"""

from collections.abc import Iterator

import numpy as np

from benefitmart.llm import arrays

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 1024


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per run of values. Returns each node's parent index within its run, or -1 for the root."""
    roots = np.repeat(arrays.offsets(sizes)[:-1], sizes)
    parents = roots - 1
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    current_nodes = roots[pending]
    while len(pending):
        edge_keys = current_nodes * _NUM_DISTANCES + _hamming_distance(
            values[pending], values[current_nodes]
        )
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = current_nodes[first_idx]
        current_nodes = pending[first_idx][inverse_idx]
        pending, current_nodes = (
            pending[current_nodes != pending],
            current_nodes[current_nodes != pending],
        )
    return parents - roots


def search(
    values: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    n_probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree with its run of probes. Yields (probe indices, node indices) for matches within ``radius``."""
    roots = arrays.offsets(sizes)[:-1]
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(roots, sizes))[children]
    edge_keys = parent_idx * _NUM_DISTANCES + _hamming_distance(
        values[children], values[parent_idx]
    )
    children = children[np.argsort(edge_keys)]
    edge_offsets = np.zeros(len(values) * _NUM_DISTANCES + 1, np.int32)
    edge_offsets[edge_keys + 1] = 1
    np.cumsum(edge_offsets, out=edge_offsets)

    probe_roots = np.repeat(roots, n_probes)
    for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_idx = np.arange(
            batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(probes))
        )
        node_idx = probe_roots[probe_idx]
        while len(probe_idx):
            distance = _hamming_distance(probes[probe_idx], values[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            start = edge_offsets[
                node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            count = (
                edge_offsets[
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                - start
            )
            probe_idx = np.repeat(probe_idx, count)
            node_idx = children[arrays.concat_ranges(start, count)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
