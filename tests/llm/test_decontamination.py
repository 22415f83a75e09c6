"""Tests for decontamination against a brute-force search. The benchmark items are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spotcast.llm import queries, words
from spotcast.llm.decontamination import (
    BenchmarkBlock,
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from spotcast.llm.tables import SCHEMAS
from spotcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    sample_rows,
)
from tests.support import collect_rows


def brute_force_matches(texts, items, ngram_size):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - ngram_size + 1, bool(item_tokens))):
            ngram_index.setdefault(item_tokens[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for text in map(tokenize, texts):
        spans = [
            (offset, offset + n) for n in lengths for offset in range(len(text) - n + 1)
        ]
        matches = [
            (start, end) for start, end in spans if text[start:end] in ngram_index
        ]
        item_ids = {
            matched_id
            for start, end in matches
            for matched_id in ngram_index[text[start:end]]
        } - {None}
        yield len(text), sorted({n for span in matches for n in range(*span)}), sorted(
            map(str, item_ids)
        )


@pytest.mark.parametrize(
    "block_chars", [10_000, 150], ids=["one block", "several blocks"]
)
def test_mark_contamination_matches_brute_force(spark, block_chars):
    rng = random.Random(2)

    def make_random_text(num_words):
        return "".join(
            rng.choice("aAbcdeé") + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(n, make_random_text(rng.choice([2, 3, 4, 9, 15]))) for n in range(14)]
    items += [
        items[0],
        (20, None),
        (21, ""),
        (22, "?!"),
        (None, "one"),
        (23, LONG_TEXT[-60:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(rng.randrange(30)) for _ in range(60)],
    ]
    docs = make_documents(spark, texts).withColumns(
        {"found": lit(1), "n_words": lit("x")}
    )
    benchmark = create_local_dataframe(spark, items, SCHEMAS["benchmark"])
    actual = mark_contamination(docs, benchmark, 4, block_chars)
    assert [row[2:] for row in collect_rows(actual, "doc_id")] == [
        (1, *row) for row in brute_force_matches(texts, items, 4)
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        words, "combine_hashes", lambda columns: np.zeros_like(next(columns))
    )
    block = BenchmarkBlock(["1", "2"], ["red green blue", "green red"], window=2)
    match_mask, item_ids = block.scan(
        words.split_words(pa.array(["blue red green", "blue green"]))
    )
    assert (list(match_mask), item_ids) == (
        [False, True, True, False, False],
        [{"1"}, set()],
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = create_local_dataframe(
        spark, [(1, "What is the capital?")], SCHEMAS["benchmark"]
    )
    rows = [
        (1, "Ä: WHAT is,\nthe capital? Oslo."),
        *[(2, "what is it")] * 2,
        (None, None),
    ]
    docs = make_documents_with_ids(spark, rows)
    assert collect_rows(drop_contaminated(docs, benchmark)) == rows[1:]
    assert collect_rows(remove_contaminated_spans(docs, benchmark)) == [
        (1, "Ä: ? Oslo."),
        *rows[1:],
    ]
    assert collect_rows(drop_contaminated(docs, benchmark.limit(0))) == rows
    assert not remove_contaminated_spans(docs.limit(0), benchmark).collect()


def test_contamination_query_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in sample_rows(sample_dir, "documents")]
    items = [tuple(row.values()) for row in sample_rows(sample_dir, "benchmark")]
    actual = collect_rows(queries.benchmark_contamination(spark, sample_dir), "doc_id")
    assert any(row[-1] for row in actual)
    assert [row[1:] for row in actual] == [
        (
            num_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for num_words, positions, ids in brute_force_matches(texts, items, 10)
    ]
