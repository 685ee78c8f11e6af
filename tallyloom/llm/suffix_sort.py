"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all suffix groups.

Multikey quicksort orders the suffixes by their first few bytes. Groups that remain tied usually share long prefixes,
so they are sorted with blind tries, which need one full comparison per suffix. Groups too large for a trie continue
through quicksort until they split into small enough groups.
"""

import numpy as np

from tallyloom.llm.arrays import lengths_to_offsets, sliding_uint64_windows

SHALLOW_BYTES = 16
MAX_TRIE_SIZE = 32

_KEY_BYTES = 8


class _SuffixBuffer:
    """A byte buffer whose suffixes are compared eight bytes at a time, up to ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data = data
        self.words = sliding_uint64_windows(data)
        self.n_bits = 8 * depth
        # The last key overlaps the previous one so that it ends exactly at `depth`.
        self.key_offsets = np.minimum(
            np.arange(0, depth, _KEY_BYTES), depth - _KEY_BYTES
        )

    def bit(self, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.data[starts + (positions >> 3)] >> (7 - (positions & 7)) & 1

    def common_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length in bits of the longest common prefix of each pair of suffixes."""
        diffs = (
            self.words[left[:, None] + self.key_offsets]
            ^ self.words[right[:, None] + self.key_offsets]
        )
        key_index = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(key_index)), key_index]
        leading_zeros = (
            np.unpackbits(first_diff.astype(">u8").view(np.uint8))
            .reshape(-1, 64)
            .argmax(axis=1)
        )
        return np.where(
            first_diff == 0,
            self.n_bits,
            8 * self.key_offsets[key_index] + leading_zeros,
        )


def _multikey_quicksort(
    text: _SuffixBuffer, starts: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each suffix's group and whether that group still needs to be sorted with a trie.

    Each pass partitions every group into suffixes less than, equal to and greater than a pivot key. The equal
    partition advances to its next key.
    """
    ranks = np.zeros(len(starts), np.int64)
    is_deep = np.zeros(len(starts), bool)
    active = np.random.default_rng(0).permutation(len(starts))
    groups = buckets[active]
    first_rank = lengths_to_offsets(np.bincount(buckets))[:-1]
    level = np.zeros(len(first_rank), np.int64)
    while len(active):
        keys = text.words[starts[active] + text.key_offsets[level][groups]]
        pivots = np.empty(len(level), np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        subgroups = 3 * groups + (keys >= pivot) + (keys > pivot)

        sizes = np.bincount(subgroups, minlength=3 * len(level)).reshape(-1, 3)
        first_rank = (first_rank[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        level = (level[:, None] + [0, 1, 0]).ravel()
        sizes = sizes.ravel()
        is_tied = (sizes > 1) & (level < len(text.key_offsets))
        needs_split = is_tied & (
            (level * _KEY_BYTES < SHALLOW_BYTES) | (sizes > MAX_TRIE_SIZE)
        )

        is_active = needs_split[subgroups]
        finished = active[~is_active]
        finished_groups = subgroups[~is_active]
        ranks[finished], is_deep[finished] = (
            first_rank[finished_groups],
            is_tied[finished_groups],
        )
        active = active[is_active]
        groups = (np.cumsum(needs_split) - 1)[subgroups[is_active]]
        first_rank = first_rank[needs_split]
        level = level[needs_split]
    return ranks, is_deep


class _BlindTries:
    """One binary Patricia trie per suffix group. Each node stores only the bit position it branches on.

    Inserting suffix i creates node i, whose children are in slots 2i and 2i + 1. A slot holds either a node index or ~j
    for the leaf of suffix j. The first suffix in a group creates no node, so its slot holds the root.
    """

    def __init__(
        self, text: _SuffixBuffer, starts: np.ndarray, group_offsets: np.ndarray
    ):
        self._text = text
        self._starts = starts
        self._root_slots = 2 * group_offsets
        self._slots = np.repeat(~np.arange(len(starts)), 2)
        self._positions = np.zeros(len(starts), np.int64)
        index_in_group = np.arange(len(starts)) - group_offsets
        for i in range(1, index_in_group.max(initial=0) + 1):
            self._insert(np.flatnonzero(index_in_group == i))

    def _descend(self, suffixes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the slot where each suffix reaches a leaf, or a node that branches at or after its bit limit."""
        slots = self._root_slots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._positions[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._text.bit(
                self._starts[suffixes[active]], self._positions[nodes]
            )
        return slots

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix per trie: descend to a leaf, compare against it and branch at the first differing bit."""
        leaves = ~self._slots[
            self._descend(suffixes, np.full(len(suffixes), self._text.n_bits))
        ]
        lcp_bits = self._text.common_bits(self._starts[suffixes], self._starts[leaves])
        suffixes = suffixes[lcp_bits < self._text.n_bits]
        lcp_bits = lcp_bits[lcp_bits < self._text.n_bits]
        slots = self._descend(suffixes, lcp_bits)
        branch_bits = self._text.bit(self._starts[suffixes], lcp_bits)
        self._positions[suffixes] = lcp_bits
        self._slots[2 * suffixes + 1 - branch_bits] = self._slots[slots]
        self._slots[slots] = suffixes

    def ranks(self) -> np.ndarray:
        """Return, for each suffix, the number of suffixes in its group that sort before it."""
        ranks = np.zeros(len(self._starts), np.int64)
        active = np.arange(len(self._starts))
        slots = self._root_slots
        while len(active):
            nodes = self._slots[slots]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            branch_bits = self._text.bit(self._starts[active], self._positions[nodes])
            ranks[active] += (
                branch_bits
                * np.bincount(nodes[branch_bits == 0], minlength=len(ranks))[nodes]
            )
            slots = 2 * nodes + branch_bits
        return ranks


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> np.ndarray:
    """Compute the inverse suffix array, ordering suffixes by bucket and then by their first ``depth`` bytes.

    A suffix's rank is the number of suffixes that sort before it, so ties share a rank. Buckets are numbered from 0,
    ``depth`` must be at least 8, and every suffix must be at least ``depth`` bytes long.
    """
    text = _SuffixBuffer(data, depth)
    ranks, is_deep = _multikey_quicksort(text, starts, buckets)
    deep = np.flatnonzero(is_deep)
    deep = deep[np.argsort(ranks[deep])]
    ranks[deep] += _BlindTries(
        text, starts[deep], np.searchsorted(ranks[deep], ranks[deep])
    ).ranks()
    return ranks
