"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spotcast.llm import jaccard_join, queries, queries_sql
from spotcast.llm.components import find_connected_components
from spotcast.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from spotcast.llm.prefix_tree import PrefixTree, SetTable
from spotcast.llm.staging import StagingArea
from spotcast.sources.tables import create_local_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_rows


def meets_threshold(left: set, right: set, threshold_pct: int) -> bool:
    """Return whether two sets overlap and their Jaccard similarity meets the threshold."""
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_components(texts, similarity):
    """Return each text's ID, shingle count, component ID and degree by comparing all pairs."""
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    doc_ids = range(len(shingle_sets))
    adjacency = [
        [
            m
            for m in doc_ids
            if m != n
            and meets_threshold(shingle_sets[n], shingle_sets[m], similarity.percent)
        ]
        for n in doc_ids
    ]
    labels, previous_labels = list(doc_ids), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[m] for m in [n, *adjacency[n]]) for n in doc_ids
        ]
    return [(n, len(shingle_sets[n]), labels[n], len(adjacency[n])) for n in doc_ids]


def make_near_duplicates() -> list[str]:
    """Generate near-duplicate clusters by replacing, inserting or deleting words in earlier texts."""
    rng = random.Random(4)
    shared_passage = generate_text(0, 50).split()
    texts = [
        generate_text(seed, rng.choice([3, 8, 14, 60, 200])).split()
        for seed in range(1, 25)
    ]
    texts += [
        generate_text(seed, rng.randint(1, 30)).split() + shared_passage
        for seed in range(25, 50)
    ]
    for i in range(300):
        words = rng.choice(texts).copy()
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randint(0, 2)] = [f"new{i}"] * rng.randint(0, 1)
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1), st.integers(1, 100)
)
def test_prefix_tree_matches_brute_force(sets, threshold_pct):
    set_ids = np.arange(len(sets))
    tree = PrefixTree(
        SetTable([np.array(sorted(elements)) for elements in sets]), set_ids[::2]
    )
    actual = [
        (leaf, probe)
        for leaf, probes in tree.matches(set_ids, threshold_pct)
        for probe in probes
    ]
    pairs = [(a, b) for a in set_ids[::2] for b in set_ids if a != b]
    assert sorted(actual) == [
        (a, b) for a, b in pairs if meets_threshold(sets[a], sets[b], threshold_pct)
    ]


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(ShingleSimilarity(), 1500), (ShingleSimilarity(words=2, percent=50), 250_000)],
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, block_shingles
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    boundary_texts = ["a b c d e f g h", "A B C D E F G H i"]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        *boundary_texts,
        LONG_TEXT[5000:],
        *make_near_duplicates(),
    ]
    actual = near_duplicate_classes(make_documents(spark, texts), similarity)
    assert collect_rows(actual, "doc_id") == brute_force_components(texts, similarity)


def test_keeps_one_row_per_cluster_regardless_of_ids_and_columns(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [(None, text), (7, f"{text} more"), (5, text), (5, text), (7, other_text)]
    rows += [(8, None), (9, None)]
    docs = make_documents_with_ids(spark, rows).withColumns(
        {"document": lit(1), "first": lit(2)}
    )
    deduplicated = collect_rows(drop_near_duplicates(docs), "doc_id")
    assert deduplicated == [(*row, 1, 2) for row in rows[3:]]


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [(max(a, b), min(a, b)) for a, b in zip(nodes, nodes[1:], strict=False)] + [
        (51, 50)
    ]
    with StagingArea(spark, "components") as staging:
        roots = find_connected_components(
            create_local_dataframe(spark, edges, "node long, root long"), staging
        )
        assert collect_rows(roots, "node") == [
            *[(node, 0) for node in range(1, 40)],
            (51, 50),
        ]


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
