"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets in a single task.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. The
remaining ties share long prefixes, on which quicksort is slow. Each tied group is inserted into a
blind trie, which locates a suffix by inspecting only the bits at which its strings branch. Both
phases are vectorized with NumPy across all buckets and tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_KEY_BYTES = 8
_COMPARED_BYTES = 2**21
_NO_DIFFERENCE = np.iinfo(np.int64).max


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Return each suffix's rank within its bucket, offset by the sizes of the preceding buckets.

    ``starts`` holds the suffix offsets, grouped by bucket. Suffixes are compared on their first
    ``depth`` bytes, which must lie within ``data``. Tied suffixes share their lowest rank.
    """
    prefix_len = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    ranks = _multikey_quicksort(data, starts, bucket_sizes, prefix_len)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if prefix_len < depth and len(tied):
        tries = _BlindTries(
            data, starts[tied] + prefix_len, ranks[tied], depth - prefix_len
        )
        ranks[tied] += tries.smaller_members()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank by three-way partitioning on 8-byte keys; only ties with the pivot use the next key."""
    keys_by_offset = np.ndarray(
        max(len(data) - _KEY_BYTES + 1, 0), ">u8", data, strides=1
    ).astype("u8")
    ranks, indices = np.empty(len(starts), np.int64), np.arange(len(starts))
    base_ranks = np.cumsum(sizes) - sizes
    depths = np.zeros_like(sizes)
    rng = np.random.default_rng(0)
    while True:
        is_active = (sizes > 1) & (depths < max_depth)
        in_active_group = np.repeat(is_active, sizes)
        ranks[indices[~in_active_group]] = np.repeat(
            base_ranks[~is_active], sizes[~is_active]
        )
        indices = indices[in_active_group]
        base_ranks = base_ranks[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(indices):
            return ranks

        offsets = np.cumsum(sizes) - sizes
        keys = keys_by_offset[starts[indices] + np.repeat(depths, sizes)]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = (keys < pivots, keys == pivots, keys > pivots)
        n_less, n_equal, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks
        )
        indices = np.concatenate([indices.compress(mask) for mask in masks])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + n_less, base_ranks + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])


class _BlindTries:
    """One binary blind trie per group of equal-length strings.

    An internal node stores only the position of its branching bit, and takes the index of the
    string whose insertion created it. ``_links`` holds two child links per node, followed by the
    roots. A link is either a node index or, for a leaf, the bitwise complement of a string index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
    ):
        size = len(starts)
        self._data = data
        self._starts = starts
        self._length = length
        self._roots = 2 * size + (np.cumsum(np.bincount(groups) > 0) - 1)[groups]
        self._links = np.zeros(self._roots.max() + 1, np.int64)
        self._bits = np.zeros(size, np.int64)
        self._leaf_of = np.arange(size)
        # Resolving insert conflicts by random priority keeps the number of passes logarithmic.
        self._lots = np.random.default_rng(0).permutation(size)

        self._links[self._roots] = ~np.arange(size)
        pending = np.flatnonzero(self._links[self._roots] != ~np.arange(size))
        while len(pending):
            pending = self._insert(pending)

    def smaller_members(self) -> np.ndarray:
        """For each string, count the strings in its group that sort strictly before it."""
        levels = []
        slots = np.arange(2 * len(self._starts), len(self._links))
        while len(parents := slots[self._links[slots] >= 0]):
            left_slots = 2 * self._links[parents]
            levels.append((parents, left_slots))
            slots = np.concatenate([left_slots, left_slots + 1])

        leaf_slots = np.flatnonzero(self._links < 0)
        leaves = ~self._links[leaf_slots]
        subtree_sizes = np.zeros_like(self._links)
        offsets = np.zeros_like(self._links)
        subtree_sizes[leaf_slots] = np.bincount(self._leaf_of)[leaves]
        for parents, left_slots in reversed(levels):
            subtree_sizes[parents] = (
                subtree_sizes[left_slots] + subtree_sizes[left_slots + 1]
            )
        for parents, left_slots in levels:
            offsets[left_slots], offsets[left_slots + 1] = (
                offsets[parents],
                offsets[parents] + subtree_sizes[left_slots],
            )
        ranks = np.zeros_like(self._leaf_of)
        ranks[leaves] = offsets[leaf_slots]
        return ranks[self._leaf_of]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert one string per target edge and return the strings that are still pending."""
        leaves = ~self._links[
            self._descend(string_ids, np.full(len(string_ids), _NO_DIFFERENCE))
        ]
        bits = self._first_difference(string_ids, leaves)
        is_new = bits != _NO_DIFFERENCE
        self._leaf_of[string_ids[~is_new]] = leaves[~is_new]
        string_ids = string_ids[is_new]
        bits = bits[is_new]

        slots = self._descend(string_ids, bits)
        max_priorities = np.zeros_like(self._links)
        np.maximum.at(max_priorities, slots, self._lots[string_ids])
        is_selected = max_priorities[slots] == self._lots[string_ids]
        nodes = string_ids[is_selected]
        bits = bits[is_selected]
        slots = slots[is_selected]
        branches = self._bit(nodes, bits)
        self._bits[nodes] = bits
        self._links[2 * nodes + branches] = ~nodes
        self._links[2 * nodes + 1 - branches] = self._links[slots]
        self._links[slots] = nodes
        return string_ids[~is_selected]

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each string's slot at a leaf or the first node branching at or past its stop bit."""
        slots = self._roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._links[slots[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(string_ids[active], self._bits[nodes])
        return slots

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[string_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _first_difference(
        self, string_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        strings = sliding_window_view(self._data, self._length)
        diff_bits = []
        n_chunks = 1 + len(string_ids) * self._length // _COMPARED_BYTES
        for chunk in np.array_split(np.arange(len(string_ids)), n_chunks):
            diff = (
                strings[self._starts[string_ids[chunk]]]
                ^ strings[self._starts[other_ids[chunk]]]
            )
            byte_offsets = (diff != 0).argmax(axis=1)
            diff_bytes = diff[np.arange(len(chunk)), byte_offsets]
            _, bit_length = np.frexp(diff_bytes.astype(np.float32))
            diff_bits.append(
                np.where(
                    diff_bytes > 0, 8 * byte_offsets + 8 - bit_length, _NO_DIFFERENCE
                )
            )
        return np.concatenate(diff_bits)
