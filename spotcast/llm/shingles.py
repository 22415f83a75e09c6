"""Word shingle sets, sorted in a corpus-wide order that puts rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spotcast.llm.tasks import Columns, map_partition_slices
from spotcast.llm.words import ngram_hashes, split_words, flatten_text_bytes

# Shingles are counted in 2**SLOT_BITS hash slots, so the broadcast rank table has a fixed size.
SLOT_BITS = 21

_NUM_CHUNKS = 1024
_SLOT_SHIFT = np.uint64(64 - SLOT_BITS)


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted arrays of 64-bit shingle hashes."""

    words: int
    slot_ranks: Broadcast

    @classmethod
    def fitted(cls, docs: DataFrame, length: int) -> "Shingler":
        """Count the shingles in ``text`` and rank the hash slots by ascending frequency."""
        schema = "counts binary, chunk int"
        partial_counts = map_partition_slices(
            docs.select("text"), partial(_count_slots, length), schema
        )
        totals = map_partition_slices(
            partial_counts.repartition("chunk"), _merge_chunk_counts, schema
        ).toArrow()
        counts = _sum_chunks(totals.to_batches()).ravel()
        ranks = np.empty(len(counts), np.uint32)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        return cls(length, docs.sparkSession.sparkContext.broadcast(ranks))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, sorted.

        The slot index in the top bits of each hash is replaced with the slot's frequency rank.
        """
        ranks, sets = self.slot_ranks.value, []
        for hashes in _shingle_hashes(texts, self.words):
            slots = hashes >> _SLOT_SHIFT
            ranked = np.sort(hashes ^ (slots ^ ranks[slots]) << _SLOT_SHIFT)
            sets.append(np.append(ranked[:1], ranked[1:][ranked[1:] != ranked[:-1]]))
        return sets


def _shingle_hashes(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes. A text of 1 to ``length`` words is a single shingle."""
    words = split_words(texts, lower=True)
    hashes = ngram_hashes(words.hashes, length)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist(), strict=False):
        if count >= length:
            yield hashes[start : start + count - length + 1]
        else:
            yield ngram_hashes(words.hashes[start : start + count], max(count, 1))


def _count_slots(length: int, parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(1 << SLOT_BITS, np.float32)
    for batch in parts:
        slots = (
            np.concatenate(list(_shingle_hashes(batch["text"], length))) >> _SLOT_SHIFT
        )
        np.add.at(counts, slots.view(np.int64), np.float32(1))
    yield _to_chunk_rows(counts.reshape(_NUM_CHUNKS, -1))


def _merge_chunk_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    yield _to_chunk_rows(_sum_chunks(parts))


def _sum_chunks(parts: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros((_NUM_CHUNKS, (1 << SLOT_BITS) // _NUM_CHUNKS), np.float32)
    for batch in parts:
        counts = (
            flatten_text_bytes(batch["counts"])[0]
            .view(np.float32)
            .reshape(-1, sums.shape[1])
        )
        for chunk, row in zip(batch["chunk"].to_pylist(), counts, strict=True):
            sums[chunk] += row
    return sums


def _to_chunk_rows(counts: np.ndarray) -> Columns:
    nonzero_chunks = np.flatnonzero(counts.any(axis=1))
    return {
        "counts": [counts[chunk].tobytes() for chunk in nonzero_chunks],
        "chunk": nonzero_chunks,
    }
