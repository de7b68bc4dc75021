"""Self-join a shard's fingerprints on Hamming distance using a binary trie."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 16


class HammingTrie:
    """Path-compressed binary tries, one for each group of distinct, ascending ``fingerprints``.

    ``same_group[i]`` indicates whether fingerprints ``i`` and ``i + 1`` share a trie. Node indices
    below ``len(fingerprints)`` are leaves. Each internal node is the branch point between two
    adjacent leaves, and its height is the number of low bits in which its leaves may differ.
    """

    def __init__(self, fingerprints: np.ndarray, same_group: np.ndarray):
        num_leaves = len(fingerprints)
        branch_heights = _bit_length(fingerprints[:-1] ^ fingerprints[1:]) * same_group
        self._height = np.concatenate([np.zeros(num_leaves, np.uint8), branch_heights])
        self._path = np.concatenate([fingerprints, fingerprints[:-1]])
        self._zero, self._one = np.zeros((2, len(self._height)), np.int64)

        first_leaf = np.arange(len(self._height))
        last_leaf = np.arange(len(self._height))
        root_by_start = np.arange(num_leaves)
        root_by_end = np.arange(num_leaves)
        for height in np.unique(branch_heights[branch_heights > 0]):
            splits = np.flatnonzero(branch_heights == height)
            nodes = num_leaves + splits
            left = root_by_end[splits]
            right = root_by_start[splits + 1]
            self._zero[nodes], self._one[nodes] = left, right
            first_leaf[nodes], last_leaf[nodes] = first_leaf[left], last_leaf[right]
            root_by_start[first_leaf[nodes]] = root_by_end[last_leaf[nodes]] = nodes

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all same-trie leaf pairs within Hamming distance ``max_distance``.

        Traversal starts from the two children of every internal node and expands the higher node of
        each pair. Prefix distance never decreases with depth, so a pair and its subtrees are pruned
        once it exceeds ``max_distance``. Depth-first traversal keeps memory bounded.
        """
        internal_nodes = np.flatnonzero(self._height)
        stack = [(self._zero[internal_nodes], self._one[internal_nodes])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            swap = self._height[left] < self._height[right]
            higher = np.where(swap, right, left)
            lower = np.where(swap, left, right)
            suffix_bits = self._height[higher]
            distances = np.bitwise_count(
                (self._path[higher] ^ self._path[lower]) >> suffix_bits
            )
            in_range = distances <= max_distance
            matched = in_range & (suffix_bits == 0)
            expand = in_range & (suffix_bits > 0)
            if matched.any():
                yield higher[matched], lower[matched]
            if expand.any():
                children = np.concatenate(
                    [self._zero[higher[expand]], self._one[higher[expand]]]
                )
                stack.append((children, np.tile(lower[expand], 2)))


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return np.bitwise_count(values)
