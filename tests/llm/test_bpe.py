"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spotcast.llm import bpe, queries, vocabulary
from spotcast.llm.vocabulary import TextEncoder, TokenIds, Vocabulary, word_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sample_rows
from tests.support import collect_rows

WORD_VOCABULARY = word_vocabulary()
BYTE_VOCABULARY = Vocabulary(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)
TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "ΟΔΟΣ İ ǅ é ́x ﬁ DON'T it's  x y\x1cz\x85",
    *["a" * length for length in (2, 3, 63, 64, 65, 5000)],
    "".join(random.Random(1).choices("the rain in spain".split(), k=3000)),
]


@pytest.fixture(
    scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY], ids=["words", "bytes"]
)
def codec(request):
    """Return the encoder, decoder and reference tokenizer for one vocabulary."""
    tokenizer_json = Path(request.param.path).read_text(encoding="utf-8")
    encoder = TextEncoder(
        bpe.BpeEncoder(tokenizer_json).encode_each, request.param.by_word
    )
    return encoder, bpe.BpeDecoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_round_trip(tokenizer, texts) -> list[tuple[list[int], str]]:
    """Return the reference tokenizer's token IDs and decoded output for each text."""
    encoded_texts = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded_texts
    ]


def assert_matches_reference(codec, texts):
    """Assert that encoding and decoding match the reference tokenizer."""
    encoder, decoder, tokenizer = codec
    tokens = encoder.encode(pa.array(texts, pa.string()))
    actual = zip(
        tokens.column(False).to_pylist(),
        decoder.decode(tokens).to_pylist(),
        strict=True,
    )
    assert list(actual) == reference_round_trip(tokenizer, texts)


def test_edge_cases_match_reference_with_word_cache_eviction(codec, monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 3)
    for texts in (
        TOKENIZER_EDGE_CASES,
        TOKENIZER_EDGE_CASES[:3],
        EDGE_CASE_TEXTS,
        TOKENIZER_EDGE_CASES,
    ):
        assert_matches_reference(codec, texts)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinrst '"), min_size=1, max_size=4))
def test_arbitrary_text_matches_reference(codec, texts):
    assert_matches_reference(codec, texts)


def test_unknown_ids_are_skipped(codec):
    _, decoder, tokenizer = codec
    ids = TokenIds.of(
        pa.array([[5, 70_000, None, -3, 160], None], pa.list_(pa.int32()))
    )
    assert decoder.decode(ids).to_pylist() == [tokenizer.decode([5, 160]), ""]


def test_encodes_edge_case_rows_and_overwrites_conflicting_columns(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": lit("x"), "computed": lit(7)}
    )
    actual = bpe.decode(bpe.encode(docs, WORD_VOCABULARY), WORD_VOCABULARY).select(
        "token_ids", "decoded", "computed"
    )
    expected = reference_round_trip(
        Tokenizer.from_file(WORD_VOCABULARY.path), EDGE_CASE_TEXTS
    )
    assert collect_rows(actual) == [(*row, 7) for row in expected]
    assert not bpe.round_trip(make_documents(spark, []), WORD_VOCABULARY).collect()


def test_rejects_unsupported_vocabularies(spark, tmp_path):
    docs = make_documents(spark, ["x"])
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(docs, Vocabulary(BYTE_VOCABULARY.path, by_word=True))
    config = json.loads(Path(BYTE_VOCABULARY.path).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(docs, Vocabulary(f"{tmp_path}/random.json"))


def test_round_trip_query_digests_match_reference(spark, sample_dir):
    texts = [row["text"] for row in sample_rows(sample_dir, "documents")]
    expected = [
        (
            len(ids),
            *[
                hashlib.sha256(x).hexdigest()
                for x in (np.array(ids, "<u4"), text.encode())
            ],
        )
        for ids, text in reference_round_trip(
            Tokenizer.from_file(WORD_VOCABULARY.path), texts
        )
    ]
    actual = collect_rows(queries.bpe_round_trip(spark, sample_dir), "doc_id")
    assert [row[1:] for row in actual] == expected
