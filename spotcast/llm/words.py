"""Vectorised word splitting and n-gram hashing for batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
# Standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 / golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` contains the words from ``bounds[t]`` up
    to ``bounds[t + 1]``. ``starts`` and ``ends`` are byte offsets into the concatenated texts,
    where text ``t`` begins at ``text_starts[t]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def distinct(self) -> list[bytes]:
        """The distinct words as a Python list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64)[
            self.codes
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``length``-word n-gram within a single text."""
        hashes = ngram_hashes(self.hashes, length)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[length - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on spaces and other ASCII ``separators``, treating nulls as empty.

    If ``lower`` is set, ASCII letters are lowercased.
    """
    data, offsets = flatten_text_bytes(texts)
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    normalised = data.tobytes().translate(table.lower() if lower else table)

    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    buffers = [
        None,
        *map(
            pa.py_buffer,
            (lengths_to_bounds(ends - starts), normalised.translate(None, b" ")),
        ),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends, offsets
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive values."""
    n_windows = max(len(hashes) - length + 1, 0)
    return combine_hashes(hashes[shift : shift + n_windows] for shift in range(length))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    first, *rest = columns
    combined = first.copy()
    for column in rest:
        combined ^= combined >> np.uint64(29)
        combined *= _HASH_MULTIPLIER
        combined += column
    return combined


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, then the end of the last."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true in each span ``[start, start + length)``."""
    mask = np.zeros(size, bool)
    for shift in range(length):
        mask[starts + shift] = True
    return mask


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. ``bounds`` must span all values."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.int64)
    return sums


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
