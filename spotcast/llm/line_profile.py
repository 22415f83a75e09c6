"""Per-line statistics for a batch of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotcast.llm.words import (
    WHITE_SPACE,
    lengths_to_bounds,
    combine_hashes,
    covered,
    ngram_hashes,
    split_words,
    segment_sums,
    flatten_text_bytes,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_SENTENCE_END_BYTES = b".?:;\"')"
# Every code point has exactly one byte that is not a UTF-8 continuation byte.
_WORD_CHAR_BYTES = bytes(
    b for b in range(256) if b not in WHITE_SPACE and b >> 6 != 0b10
)


class LineProfile:
    """Statistics for non-blank lines. Text ``t`` spans lines ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
        non_blank = pc.match_substring_regex(split.flatten(), r"[^ \t-\r]")
        mask = non_blank.to_numpy(zero_copy_only=False)
        text_offsets = split.offsets.to_numpy()
        self.bounds = lengths_to_bounds(mask)[text_offsets]
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.numbers = np.flatnonzero(mask) - text_offsets[self.texts]
        self._lines = split.flatten().filter(non_blank)
        self._words = split_words(self._lines)
        self._bytes = flatten_text_bytes(self._lines)[0].tobytes()
        self.n_words = self._words.counts

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-line count or flag for each text."""
        return segment_sums(values, self.bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points inside words, per line."""
        return self._count(_WORD_CHAR_BYTES)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of ``SYMBOLS`` characters per line."""
        return self._count(SYMBOLS)

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line of the same text."""
        keys = self.texts << 32 | self._lines.dictionary_encode().indices.to_numpy()
        duplicate = np.ones(len(keys), bool)
        duplicate[np.unique(keys, return_index=True)[1]] = False
        return duplicate

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words per line in n-grams that repeat in its text. N-grams may span lines."""
        text_indices = np.repeat(self.texts, self.n_words).astype(np.uint64)
        hashes = ngram_hashes(self._words.hashes, REPEAT_WINDOW)
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
        )
        keys = combine_hashes([hashes[starts], text_indices[starts]])
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        repeated = covered(
            starts[np.bincount(codes)[codes] > 1], REPEAT_WINDOW, len(text_indices)
        )
        return segment_sums(repeated, self._words.bounds)

    def features(self) -> dict[str, np.ndarray]:
        """Return language-independent features for each line, ranging from 0 to about 1."""
        words = self._words
        repeats_previous = np.append(False, words.codes[1:] == words.codes[:-1])[
            : len(words.codes)
        ]
        last_bytes = np.frombuffer(self._bytes, np.uint8)[
            words.ends[words.bounds[1:] - 1] - 1
        ]
        return {
            "bias": np.ones(len(self.n_words)),
            "length": np.log(np.minimum(self.n_words, 100)) / np.log(100),
            "word_length": np.minimum(self.word_chars / self.n_words / 20, 1),
            "ends_sentence": np.isin(last_bytes, list(_SENTENCE_END_BYTES)),
            "symbols": np.minimum(self.n_symbols / self.n_words, 1),
            "exclamations": np.minimum(self._count(b"!") / self.n_words, 1),
            "capitals": self._count(string.ascii_uppercase.encode()) / self.word_chars,
            "digits": self._count(string.digits.encode()) / self.word_chars,
            "echoes": segment_sums(repeats_previous, words.bounds) / self.n_words,
            "repeats": self.n_repeat_words / self.n_words,
            "duplicate": self.is_duplicate,
        }

    def _count(self, target_bytes: bytes) -> np.ndarray:
        mask = self._bytes.translate(bytes(byte in target_bytes for byte in range(256)))
        return segment_sums(np.frombuffer(mask, np.uint8), self._words.text_starts)
