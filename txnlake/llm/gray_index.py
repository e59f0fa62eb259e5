"""A hierarchical index for finding 64-bit fingerprints within a small Hamming distance of each other.

Implements the HA-index of Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (EDBT 2015). Neighbours in Gray order share many bits. Each node stores the bits
common to all fingerprints in its subtree, excluding those already stored by an ancestor. A search accumulates
the Hamming distance as it descends and prunes a subtree once the distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
# Maximum number of (query, node) pairs expanded per batch.
_MAX_FRONTIER_SIZE = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in reflected Gray code order."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _build_tree_levels(fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node masks and bit patterns for each level, from the root to the leaves (one per fingerprint)."""
    levels = []
    and_bits = or_bits = fingerprints
    while len(and_bits) > 1:
        starts = np.arange(0, len(and_bits), _FANOUT)
        parent_and = np.bitwise_and.reduceat(and_bits, starts)
        parent_or = np.bitwise_or.reduceat(or_bits, starts)
        parent_varying_bits = np.repeat(parent_and ^ parent_or, _FANOUT)[
            : len(and_bits)
        ]
        levels.append((~(and_bits ^ or_bits) & parent_varying_bits, and_bits))
        and_bits, or_bits = parent_and, parent_or
    return [(~(and_bits ^ or_bits), and_bits), *reversed(levels)]


def find_close_pairs(
    fingerprints: np.ndarray, groups: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-group pairs with Hamming distance at most `max_distance`, in bounded batches."""
    order = np.lexsort((gray_rank(fingerprints), groups))
    fingerprints = fingerprints[order]
    groups = groups[order]
    group_ends = np.searchsorted(groups, groups, "right")
    levels = _build_tree_levels(fingerprints)
    # Every query is itself in the tree, so its distance from the root's pattern is zero.
    stack = [
        (
            1,
            np.arange(len(order)),
            np.zeros(len(order), np.int64),
            np.zeros(len(order), np.uint8),
        )
    ]
    while stack and len(levels) > 1:
        depth, *frontier = stack.pop()
        if len(frontier[0]) > _MAX_FRONTIER_SIZE:
            stack.append((depth, *[column[_MAX_FRONTIER_SIZE:] for column in frontier]))
        query, parent, distance = (
            np.repeat(column[:_MAX_FRONTIER_SIZE], _FANOUT) for column in frontier
        )
        node = parent * _FANOUT + np.arange(len(parent)) % _FANOUT
        leaves_per_node = _FANOUT ** (len(levels) - 1 - depth)
        later_in_group = ((node + 1) * leaves_per_node > query + 1) & (
            node * leaves_per_node < group_ends[query]
        )
        query = query[later_in_group]
        node = node[later_in_group]
        distance = distance[later_in_group]
        masks, patterns = levels[depth]
        distance = distance + np.bitwise_count(
            (fingerprints[query] ^ patterns[node]) & masks[node]
        )
        is_close = distance <= max_distance
        if leaves_per_node == 1:
            yield order[query[is_close]], order[node[is_close]]
        else:
            stack.append(
                (depth + 1, query[is_close], node[is_close], distance[is_close])
            )


def find_cluster_roots(
    fingerprints: np.ndarray, groups: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component. Close pairs are streamed, not stored."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, groups, max_distance):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
