"""Filter documents by the fraction of their words that are in content lines.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, so an
ambiguous line tends to get the label of adjacent lines. Documents are assessed within their
partitions, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from spotcast.llm.crf import ChainModel
from spotcast.llm.fitting import sample_by_hash, sample_by_doc_id
from spotcast.llm.line_profile import LineProfile
from spotcast.llm.tasks import (
    Columns,
    map_slices,
    unique_column_name,
    with_computed_columns,
)
from spotcast.llm.words import to_list_array, lengths_to_bounds

CONTENT, BOILERPLATE = 0, 1
# Maximum number of labeled documents used for training. At most twice as many line segments are
# sampled from them.
SAMPLE_DOCUMENTS = 2000

_LINES_PER_SEGMENT = 5
_LINES_PER_CHAIN = 12
_PENALTY = 0.3

# Feature weights before training. Positive values indicate boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 0.0,
    "length": -2.0,
    "word_length": 0.0,
    "ends_sentence": -1.5,
    "symbols": 9.0,
    "exclamations": 4.0,
    "capitals": 4.0,
    "digits": 3.0,
    "echoes": 6.0,
    "repeats": 2.0,
    "duplicate": 2.0,
}
PRIOR_MODEL = ChainModel(
    weights=np.array([[0.0, weight] for weight in _PRIOR_WEIGHTS.values()]),
    transitions=np.array([[0.0, -1.0], [-1.0, 0.0]]),
)

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and content share thresholds that a document must meet."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> ChainModel:
    """Fit the line classifier on a bounded sample of documents whose ``quality`` is 1 or 0.

    Each line inherits its document's label. Line segments from different documents are
    concatenated into chains so that the training data includes label transitions. Ids with
    conflicting labels are excluded. With few labels the model stays close to ``PRIOR_MODEL``; if
    either class is missing, ``PRIOR_MODEL`` is returned.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sample_by_doc_id(consistent_labels, sample_documents)), "doc_id"
    )
    label = when(col("quality") == 1, CONTENT).otherwise(BOILERPLATE).alias("label")
    segments = map_slices(
        sampled_docs.select("text", label),
        _build_line_segments,
        "label int, features array<double>",
    )
    sampled_segments = sample_by_hash(
        segments.distinct(), 2 * sample_documents, "label", "features"
    ).toArrow()

    n_features = len(_PRIOR_WEIGHTS)
    features = sampled_segments["features"].combine_chunks()
    line_labels = np.repeat(
        sampled_segments["label"].to_numpy(),
        features.value_lengths().to_numpy() // n_features,
    )
    n_lines = len(line_labels) // _LINES_PER_CHAIN * _LINES_PER_CHAIN
    if len(np.unique(line_labels[:n_lines])) < 2:
        return PRIOR_MODEL
    chains = (
        features.flatten()
        .to_numpy()[: n_lines * n_features]
        .reshape(-1, _LINES_PER_CHAIN, n_features)
    )
    return PRIOR_MODEL.refined(
        chains, line_labels[:n_lines].reshape(-1, _LINES_PER_CHAIN), _PENALTY
    )


def assess_quality(
    docs: DataFrame,
    model: ChainModel = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and flags for ``text``, replacing columns of the same names.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; see ``LineProfile``. ``base_failed`` flags texts with too few words
    (such as null or empty ones) or too many repeated words. ``boilerplate_lines`` holds the
    zero-based indices of boilerplate lines, ``content_share`` is the fraction of words in the other
    lines, and ``kept`` is true if the document passes the filter.
    """
    return with_computed_columns(
        docs, partial(_assess_batch, model, rules), _ASSESSMENT_SCHEMA, "text"
    )


def filter_by_quality(
    docs: DataFrame,
    model: ChainModel = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    flag_column = unique_column_name(docs, "kept")

    def compute_keep_flag(texts: pa.Array) -> Columns:
        return {flag_column: _assess_batch(model, rules, texts)["kept"]}

    return (
        with_computed_columns(docs, compute_keep_flag, f"{flag_column} boolean", "text")
        .filter(flag_column)
        .drop(flag_column)
    )


def _assess_batch(model: ChainModel, rules: QualityRules, texts: pa.Array) -> Columns:
    lines = LineProfile(texts)
    is_boilerplate = model.decode(_feature_matrix(lines), lines.bounds) == BOILERPLATE
    n_words = lines.per_text(lines.n_words)
    n_repeat_words = lines.per_text(lines.n_repeat_words)
    content_share = lines.per_text(lines.n_words * ~is_boilerplate) / np.maximum(
        n_words, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    boilerplate_lines = to_list_array(
        lines.numbers[is_boilerplate], lengths_to_bounds(lines.per_text(is_boilerplate))
    )
    return {
        "n_words": n_words,
        "word_chars": lines.per_text(lines.word_chars),
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": boilerplate_lines,
    }


def _build_line_segments(texts: pa.Array, labels: pa.Array) -> Columns:
    """Split each text into line segments, each with the text's label and flattened features."""
    lines = LineProfile(texts)
    features = _feature_matrix(lines)
    index_in_text = np.arange(len(features)) - lines.bounds[lines.texts]
    starts = np.flatnonzero(index_in_text % _LINES_PER_SEGMENT == 0)
    segments = to_list_array(
        features.ravel(), np.append(starts, len(features)) * features.shape[1]
    )
    return {"label": labels.take(lines.texts[starts]), "features": segments}


def _feature_matrix(lines: LineProfile) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
