"""Set similarity join that traverses a prefix tree with a batch of probe sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from spotcast.llm.words import lengths_to_bounds


class SetTable:
    """Sorted integer sets, each with a bitmap over the elements that occur in multiple sets.

    Elements are remapped to dense ids that preserve their order.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self._bounds = lengths_to_bounds(self.sizes)
        _, self._elements, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self._keys = set_ids << 32 | self._elements
        self._shared = frequencies > 1
        self._columns = np.cumsum(frequencies > 1) - 1

        shared = self._shared[self._elements]
        columns = self._columns[self._elements[shared]]
        self.bits = np.zeros((len(sets), self._shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(self.bits, (set_ids[shared], columns >> 6), _bit_mask(columns))

    def __getitem__(self, index: int) -> np.ndarray:
        return self._elements[self._bounds[index] : self._bounds[index + 1]]

    def overlaps(self, set_ids: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Return each given set's intersection size with another set's sorted ``elements``."""
        columns = self._columns[elements[self._shared[elements]]]
        if not len(columns):
            return np.zeros(len(set_ids), np.int64)
        start = columns[0] >> 6
        end = (columns[-1] >> 6) + 1
        mask = np.zeros(end - start, np.uint64)
        np.bitwise_or.at(mask, (columns >> 6) - start, _bit_mask(columns))
        return np.bitwise_count(self.bits[set_ids, start:end] & mask).sum(
            axis=1, dtype=np.int64
        )

    def remaining(self, set_ids: np.ndarray, element: int) -> np.ndarray:
        """Count the elements greater than ``element`` in each given set."""
        return self._bounds[set_ids + 1] - np.searchsorted(
            self._keys, (set_ids << 32) + element, "right"
        )


class PrefixTree:
    """A path-compressed trie over selected sets of a ``SetTable``.

    The sets are sorted lexicographically, so each node is a contiguous range of sets. The range
    splits into children where adjacent sets have the shortest common prefix.
    """

    def __init__(self, table: SetTable, set_ids: np.ndarray) -> None:
        self._table = table
        self._leaves = np.array(
            sorted(set_ids, key=lambda s: table[s].astype(">u4").tobytes()), int
        )
        self._sizes = table.sizes[self._leaves]
        prefix_lengths = [
            _common_prefix_length(table[a], table[b]) for a, b in pairwise(self._leaves)
        ]
        self._common = np.array(prefix_lengths, np.int64)

    def matches(
        self, probes: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed set with the ``probes`` that match it, excluding self-matches.

        A match has a Jaccard similarity of at least ``min_percent``. The overlap along an edge is
        computed once for the whole subtree. A probe is pruned from a subtree as soon as the
        remaining elements on either side are too few to reach the threshold.
        """
        table = self._table
        stack = [(0, len(self._leaves), 0, probes, np.zeros(len(probes), np.int64))]
        while stack and len(self._leaves):
            start, end, depth, candidates, overlap = stack.pop()
            sizes = self._sizes[start:end]
            prefix_lengths = self._common[start : end - 1]
            prefix = table[self._leaves[start]][: prefix_lengths.min(initial=sizes[0])]
            overlap = overlap + table.overlaps(candidates, prefix[depth:])

            remaining = table.remaining(candidates, prefix[-1] if len(prefix) else -1)
            max_overlap = overlap + np.minimum(remaining, sizes.max() - len(prefix))
            can_match = (
                max_overlap * (100 + min_percent)
                >= (table.sizes[candidates] + sizes.min()) * min_percent
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            if len(sizes) == 1:
                yield self._leaves[start], candidates[candidates != self._leaves[start]]
                continue
            child_bounds = [
                start,
                *(start + 1 + np.flatnonzero(prefix_lengths == len(prefix))),
                end,
            ]
            stack += [
                (lo, hi, len(prefix), candidates, overlap)
                for lo, hi in pairwise(child_bounds)
            ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _bit_mask(columns: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (columns & 63).astype(np.uint64)
