"""Tests for word splitting and batch slicing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spotcast.llm import tasks
from spotcast.llm.words import NON_ALPHANUMERIC, split_words


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB É.\t\n\x00 ", max_size=12), min_size=1, max_size=6)
)
def test_words_and_ngrams_match_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(sliced, NON_ALPHANUMERIC, lower=True)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert list(words.counts) == [len(tokens) for tokens in expected]
    assert [words.distinct[code] for code in words.codes] == sum(expected, [])

    bigrams = [
        tuple(tokens[i : i + 2]) for tokens in expected for i in range(len(tokens) - 1)
    ]
    hashes = words.windows(2)[1].tolist()
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_slices_batches_by_byte_size_without_dropping_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["x" * 4, None, "x" * 7, "x" * 50, "", "x"]})
    assert [len(part) for part in tasks.slice_batches([batch, batch.slice(0, 0)])] == [
        3,
        1,
        2,
    ]
