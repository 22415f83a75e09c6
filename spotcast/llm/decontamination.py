"""Detect and remove benchmark contamination in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The benchmark's
word n-grams are broadcast as a hash set, so documents are scanned without a shuffle. Every hash
match is verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from spotcast.llm.tasks import Columns, unique_column_name, with_computed_columns
from spotcast.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    to_list_array,
    covered,
    concat_ranges,
    split_words,
    flatten_text_bytes,
)
from spotcast.storage import materialize

WINDOW_WORDS = 10
# Maximum benchmark characters per broadcast, exceeded by at most one item. Larger benchmarks are
# split into blocks, and the documents are scanned once per block.
BLOCK_CHARS = 8 << 20

_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids``, replacing those columns if present.

    Each benchmark item contributes all its n-grams of ``window`` words. A shorter item is a single
    n-gram, and an item with no words contributes none. ``hit_words`` holds the zero-based positions
    of the words in ``text`` covered by any matching n-gram. ``item_ids`` lists the matching items
    as sorted, distinct strings; an item with a null id still matches but is not listed. Null text
    has no words.
    """
    matches_col = unique_column_name(docs_df, "found")
    marked_df = _with_matches(docs_df, matches_col, benchmark_df, window, block_chars)
    fields = marked_df.schema[matches_col].dataType.names
    return marked_df.withColumns(
        {name: col(matches_col)[name] for name in fields}
    ).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, leaving the rest unchanged."""
    matches_col = unique_column_name(docs_df, "found")
    marked_df = _with_matches(docs_df, matches_col, benchmark_df, window, BLOCK_CHARS)
    return marked_df.filter(size(col(matches_col)["hit_words"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched word spans from ``text``, keeping all rows. Clean texts are unchanged."""
    matches_col = unique_column_name(docs_df, "found")
    marked_df = _with_matches(docs_df, matches_col, benchmark_df, window, BLOCK_CHARS)
    hit_words = col(matches_col)["hit_words"]
    return with_computed_columns(
        marked_df, _remove_words, "text string", "text", hit_words
    ).drop(matches_col)


@dataclass(frozen=True)
class _Windows:
    """Index of distinct n-grams of one length, sorted by hash, with the items containing each."""

    length: int
    hashes: np.ndarray
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    # Prefilter indexed by the low hash bits. One lookup rules out nearly every document n-gram.
    present: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int, whole_items_only: bool) -> "_Windows":
        starts, hashes = words.windows(length)
        if whole_items_only:
            is_whole_item = words.counts[words.owners[starts]] == length
            starts = starts[is_whole_item]
            hashes = hashes[is_whole_item]
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = ~_ngrams_equal(
            words.codes, starts[1:], words.codes, starts[:-1], length
        )
        prefilter = np.zeros(1 << (16 * len(starts)).bit_length(), bool)
        prefilter[hashes & np.uint64(len(prefilter) - 1)] = True
        bounds = np.append(np.flatnonzero(is_first), len(starts))
        return cls(
            length,
            hashes[is_first],
            starts[is_first],
            bounds,
            words.owners[starts],
            prefilter,
        )

    def candidates(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and benchmark n-gram index of each hash match."""
        starts, hashes = words.windows(self.length)
        may_match = self.present[hashes.view(np.int64) & (len(self.present) - 1)]
        starts = starts[may_match]
        hashes = hashes[may_match]
        lower_bounds = np.searchsorted(self.hashes, hashes)
        match_counts = np.searchsorted(self.hashes, hashes, side="right") - lower_bounds
        return np.repeat(starts, match_counts), concat_ranges(
            lower_bounds, match_counts
        )


class BenchmarkBlock:
    """N-gram index for one block of benchmark items."""

    def __init__(
        self, item_ids: list[str | None], texts: list[str], window: int
    ) -> None:
        words = _words(pa.array(texts, pa.large_string()))
        self._item_ids = item_ids
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        lengths = np.unique(np.minimum(words.counts[words.counts > 0], window)).tolist()
        self._windows = [
            _Windows.of(words, length, length < window) for length in lengths
        ]

    def scan(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Return a mask of matched words and the matching benchmark item ids for each document."""
        hit_mask = np.zeros(len(words.codes), bool)
        item_ids: list[set] = [set() for _ in words.counts]
        for ngrams in self._windows:
            starts, ngram_idx = ngrams.candidates(words)
            if not len(starts):
                continue
            codes = (
                pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
            )
            is_match = _ngrams_equal(
                codes[words.codes],
                starts,
                self._codes,
                ngrams.first_words[ngram_idx],
                ngrams.length,
            )
            hit_mask |= covered(starts[is_match], ngrams.length, len(hit_mask))

            doc_idx, ngram_idx = _distinct_pairs(
                words.owners[starts[is_match]], ngram_idx[is_match]
            )
            item_counts = (
                ngrams.item_bounds[ngram_idx + 1] - ngrams.item_bounds[ngram_idx]
            )
            item_idx = ngrams.items[
                concat_ranges(ngrams.item_bounds[ngram_idx], item_counts)
            ]
            for doc, item in zip(
                *_distinct_pairs(np.repeat(doc_idx, item_counts), item_idx), strict=True
            ):
                item_ids[doc].add(self._item_ids[item])
        return hit_mask, [ids - {None} for ids in item_ids]


def _with_matches(
    docs_df: DataFrame,
    name: str,
    benchmark_df: DataFrame,
    window: int,
    block_chars: int,
) -> DataFrame:
    """Add the struct column ``name`` with matches accumulated across all benchmark blocks."""
    df = docs_df.withColumn(name, lit(None).cast(f"struct<{_MATCHES_SCHEMA}>"))
    previous_matches = [col(name)[field] for field in ("hit_words", "item_ids")]
    for block_idx, block in enumerate(_blocks(benchmark_df, window, block_chars)):
        # Materialize between scans, or every task would hold all blocks in memory at once.
        df = materialize(df) if block_idx else df
        scan = partial(
            _match_block, docs_df.sparkSession.sparkContext.broadcast(block), name
        )
        df = with_computed_columns(
            df, scan, f"{name} struct<{_MATCHES_SCHEMA}>", "text", *previous_matches
        )
    return df


def _blocks(
    benchmark_df: DataFrame, window: int, block_chars: int
) -> Iterator[BenchmarkBlock]:
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").filter(
        "text != ''"
    )
    total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    item_ids, texts, buffered_chars = [], [], 0
    for item_id, text in items_df.repartition(
        total_chars // block_chars + 1
    ).toLocalIterator():
        if buffered_chars >= block_chars:
            yield BenchmarkBlock(item_ids, texts, window)
            item_ids, texts, buffered_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        buffered_chars += len(text)
    yield BenchmarkBlock(item_ids, texts, window)


def _match_block(
    block: Broadcast,
    name: str,
    texts: pa.Array,
    hit_before: pa.Array,
    ids_before: pa.Array,
) -> Columns:
    words = _words(texts)
    hit_mask, item_ids = block.value.scan(words)
    hit_mask[_to_flat_positions(words, hit_before)] = True
    hit_idx = np.flatnonzero(hit_mask)
    word_positions = (hit_idx - words.bounds[words.owners[hit_idx]]).astype(np.int32)
    new_and_old_ids = zip(item_ids, ids_before.to_pylist(), strict=True)
    matches = {
        "n_words": pa.array(words.counts),
        "hit_words": to_list_array(
            word_positions, np.searchsorted(hit_idx, words.bounds)
        ),
        "item_ids": pa.array(
            [sorted(new.union(old or ())) for new, old in new_and_old_ids],
            pa.list_(pa.string()),
        ),
    }
    return {name: pa.record_batch(matches).to_struct_array()}


def _remove_words(texts: pa.Array, hit_words: pa.Array) -> Columns:
    words, (data, _) = _words(texts), flatten_text_bytes(texts)
    hit_idx = _to_flat_positions(words, hit_words)
    ends = words.ends[hit_idx]
    adjacent_idx = np.flatnonzero(
        (np.diff(hit_idx) == 1) & (np.diff(words.owners[hit_idx]) == 0)
    )
    ends[adjacent_idx] = words.starts[hit_idx[adjacent_idx + 1]]
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(words.starts[hit_idx], ends - words.starts[hit_idx])] = (
        False
    )
    buffers = (
        data[start:end][keep_mask[start:end]]
        for start, end in pairwise(words.text_starts)
    )
    cleaned_texts = [buffer.tobytes().decode(errors="replace") for buffer in buffers]
    return {
        "text": pa.array(
            cleaned_texts, mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    }


def _words(texts: pa.Array) -> Words:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def _to_flat_positions(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-document word positions to indices into the flattened word array."""
    return (
        words.bounds[pc.list_parent_indices(positions).to_numpy()]
        + positions.flatten().to_numpy()
    )


def _ngrams_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
