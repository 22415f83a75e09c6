"""Apply byte-pair encoding (BPE) merges to batches of words."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from spotcast.llm.vocabulary import TokenIds
from spotcast.llm.words import lengths_to_bounds, concat_ranges

# Scanning for the minimum is quadratic, so longer words keep their ranks in a heap.
MAX_SHORT_WORD_LENGTH = 64

_NO_MERGE_RANK = np.iinfo(np.int32).max
_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's BPE merge rules, applied lowest rank first and leftmost first on ties."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]) -> None:
        self._ranks = {
            ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = np.array([ids[a + b] for a, b in merges], np.int32)
        pairs = sorted(self._ranks)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self._ranks.get, pairs), _NO_MERGE_RANK], np.int32
        )

    def apply(self, words: TokenIds) -> TokenIds:
        """Merge the base symbols of each word until no merge rule applies."""
        tokens = words.ids.copy()
        starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        long_words = np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH)
        self._merge_short(tokens, starts, lengths)
        for word in long_words:
            merged = self._merge_long(tokens[starts[word] :][: lengths[word]].tolist())
            lengths[word] = len(merged)
            tokens[starts[word] :][: len(merged)] = merged
        return TokenIds(
            tokens[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, using one contiguous row of tokens and of ranks per word.

        Words with the same token count form a matrix. Each step finds the lowest-ranked pair in
        every row, merges it and recomputes the two adjacent ranks. The merged words are then
        batched with the words that started one token shorter.
        """
        max_width = lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0)
        words = np.empty(0, np.int64)
        tokens = ranks = np.empty(0, np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_words, None] + np.arange(width)]
            tokens = np.vstack([tokens.reshape(len(words), width), new_tokens])
            new_ranks = self._ranks_of(new_tokens[:, :-1], new_tokens[:, 1:])
            ranks = np.vstack([ranks.reshape(len(words), width - 1), new_ranks])
            words = np.concatenate([words, new_words])

            done = ranks.min(axis=1, initial=_NO_MERGE_RANK) == _NO_MERGE_RANK
            symbols[starts[words[done], None] + np.arange(width)] = tokens[done]
            lengths[words[done]] = width
            words = words[~done]
            tokens = tokens[~done]
            ranks = ranks[~done]
            if len(words):
                tokens, ranks = self._merge_lowest(tokens, ranks)

    def _merge_lowest(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words, n_pairs = ranks.shape
        rows = np.arange(n_words)
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos + 1] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(n_pairs + 1) != merge_pos[:, None]
        tokens = tokens[keep_mask].reshape(n_words, n_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(n_words, n_pairs - 1)
        for adjacent_pos in (merge_pos - 1, merge_pos):
            row = rows[(adjacent_pos >= 0) & (adjacent_pos < n_pairs - 1)]
            pos = adjacent_pos[row]
            ranks[row, pos] = self._ranks_of(tokens[row, pos], tokens[row, pos + 1])
        return tokens, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._pair_ranks[indices],
            np.int32(_NO_MERGE_RANK),
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or tokens[left] == _TOMBSTONE or next_pos[left] == end:
                return None
            return self._ranks.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token != _TOMBSTONE]
