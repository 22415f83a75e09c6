"""Tests for line labelling and quality filtering. The boilerplate lines are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spotcast.llm import queries
from spotcast.llm.crf import ChainModel
from spotcast.llm.quality import (
    PRIOR_MODEL,
    assess_quality,
    fit_line_model,
    filter_by_quality,
)
from spotcast.llm.tables import SCHEMAS, read_corpus_table
from spotcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
)
from tests.support import as_pandas, data_dir, collect_rows

NAV_MENU_TEXT = "Home | News | Sport | Weather | Log in | Contact"


def counted(text):
    """Return the reference quality counts for a text and whether it fails the base checks."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    return (
        *(
            len(words),
            len(b"".join(words).decode()),
            sum(byte in b"#*$%&|<>" for byte in data),
        ),
        *(len(lines) - len(set(lines)), repeated),
        len(words) < 20 or 100 * repeated > 30 * len(words),
    )


def score_label_sequence(model, features, labels):
    """Return the sum of the emission and transition scores for a label sequence."""
    transition_score = sum(model.transitions[pair] for pair in pairwise(labels))
    return (features @ model.weights)[
        range(len(labels)), list(labels)
    ].sum() + transition_score


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 4, 10, 16, 18])
    model = ChainModel(rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3)))
    features, expected = rng.normal(size=(18, 4)), []
    for chain in np.split(features, bounds[1:-1]):
        candidates = list(product(range(3), repeat=len(chain)))
        expected += candidates[
            np.argmax(
                [score_label_sequence(model, chain, labels) for labels in candidates]
            )
        ]
    assert list(model.decode(features, bounds)) == expected


def test_fitted_chain_model_is_at_local_loss_minimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12, 4, 2))
    labels = rng.integers(0, 2, (12, 4))

    def loss(params):
        model = ChainModel(*np.vsplit(params, 2))
        total = (params**2).sum() / 2
        for chain, true_labels in zip(features, labels, strict=True):
            scores = [
                score_label_sequence(model, chain, candidate)
                for candidate in product(range(2), repeat=4)
            ]
            total += np.logaddexp.reduce(scores) - score_label_sequence(
                model, chain, true_labels
            )
        return total

    fitted = ChainModel(np.zeros((2, 2)), np.zeros((2, 2))).refined(
        features, labels, penalty=1.0
    )
    params = np.vstack([fitted.weights, fitted.transitions])
    perturbations = 0.01 * np.vstack([np.eye(8), -np.eye(8)]).reshape(16, 4, 2)
    assert loss(params) < min(loss(params + delta) for delta in perturbations)


def test_edge_case_text_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a\n\n\na\na \n \n \n<#>",
        f"{generate_text(1, 9)}\n" * 2 + generate_text(2, 42),
    ]
    actual_df = assess_quality(
        make_documents(spark, texts).withColumn("n_words", lit("x"))
    )
    assert [row[2:8] for row in collect_rows(actual_df, "doc_id")] == list(
        map(counted, texts)
    )
    assert not assess_quality(make_documents(spark, [])).collect()


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    good_text = "\n".join(
        [
            NAV_MENU_TEXT,
            "",
            generate_text(1, 30),
            "Page 2",
            generate_text(2, 30),
            NAV_MENU_TEXT,
        ]
    )
    bad_text = "\n".join(
        [generate_text(3, 9), NAV_MENU_TEXT, "Page 2", NAV_MENU_TEXT[::-1]]
    )
    docs_df = make_documents(spark, [good_text, bad_text, good_text])
    actual = collect_rows(
        assess_quality(docs_df).select("kept", "base_failed", "boilerplate_lines")
    )
    assert actual[:2] == [(True, False, [0, 5]), (False, False, [1, 2, 3])]
    filtered_df = filter_by_quality(docs_df.withColumn("kept", lit("own")))
    assert collect_rows(filtered_df) == [(0, good_text, "own"), (2, good_text, "own")]


def test_fitted_model_classifies_held_out_documents_correctly(spark):
    corpus_dir = data_dir("sf0.01")
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), sample_documents=150
    )
    assert not np.allclose(model.transitions, PRIOR_MODEL.transitions)
    held_out_df = assess_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    )
    predictions = as_pandas(
        held_out_df.where("NOT base_failed").select("quality", "kept")
    )
    assert list(predictions.groupby("quality").kept.mean()) == pytest.approx(
        [0, 1], abs=0.02
    )


def test_falls_back_to_prior_model_when_a_class_is_missing(spark):
    labels_df = create_local_dataframe(
        spark, [(7, 1, 0), (3, 0, 0), (3, 1, 0), (4, None, 0)], SCHEMAS["labels"]
    )
    assert (
        fit_line_model(make_documents(spark, EDGE_CASE_TEXTS), labels_df) is PRIOR_MODEL
    )


def test_quality_query_matches_reference_for_all_sample_documents(spark, sample_dir):
    actual = collect_rows(queries.quality_verdicts(spark, sample_dir), "doc_id")
    texts = [row["text"] for row in sample_rows(sample_dir, "documents")]
    assert [row[1:7] for row in actual] == list(map(counted, texts))
    assert not any(row[6] and row[7] for row in actual)
