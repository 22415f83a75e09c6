"""Detect license notices in documents.

A classifier scores every paragraph, and each prediction is confirmed against the templates of the
predicted license family. Documents are scanned within their partitions, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, explode, sort_array

from spotcast.llm.fitting import sample_by_hash, sample_by_doc_id
from spotcast.llm.license_model import (
    CLASSES,
    NONE,
    UNKNOWN,
    LicenseModel,
    catalogue,
    fit_on_examples,
)
from spotcast.llm.tasks import Columns, map_slices, with_computed_columns
from spotcast.llm.words import to_list_array

# Maximum number of corpus paragraphs used for training, and of document ids sampled to get them.
SAMPLE_PARAGRAPHS = 1000
# Minimum fraction of a template's n-grams that a paragraph must contain to confirm a prediction.
MIN_TEMPLATE_SHARE = 0.8

# Sampled paragraphs matching this may be notices, so they are excluded from the negative examples.
_NOTICE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights reserved|public domain|permi[st]|proprietary|cc.by"
)
_NOTICE_SCHEMA = (
    "paragraph int, family string, license string, confidence double, template_share double, "
    "confirmed boolean"
)


def fit_license_model(
    docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS
) -> LicenseModel:
    """Fit the classifier on known notices, with a bounded sample of paragraphs as negatives.

    If the corpus is empty, the built-in hard negatives are the only negative examples.
    """
    sampled_ids = sample_by_doc_id(docs.select("doc_id"), sample_paragraphs)
    paragraphs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id", "semi")
        .select(explode(F.split("text", "\n")).alias("text"))
        .filter(~col("text").rlike(_NOTICE_KEYWORD_PATTERN))
    )
    features = map_slices(paragraphs, _features, "features array<int>").distinct()
    sampled_rows = sample_by_hash(features, sample_paragraphs, "features").collect()
    return fit_on_examples([row.features for row in sampled_rows])


def scan_licenses(
    docs: DataFrame, model: LicenseModel, separator: str = "\n"
) -> DataFrame:
    """Add ``notices`` and ``license_families`` to every row, replacing columns of those names.

    Paragraphs are split on ``separator``; pass two newlines for hard-wrapped text. Each notice has
    a zero-based ``paragraph`` index, ``family``, ``license``, the classifier's ``confidence``,
    ``template_share`` and a ``confirmed`` flag based on that share. An unconfirmed notice has the
    family ``unknown`` and a null ``license``. ``license_families`` lists the distinct families,
    sorted. Both arrays are empty if the text is null, is empty or contains no notice.
    """
    detect_notices = partial(_detect_notices, model, separator.encode())
    scanned = with_computed_columns(
        docs, detect_notices, f"notices array<struct<{_NOTICE_SCHEMA}>>", "text"
    )
    return scanned.withColumn(
        "license_families", sort_array(array_distinct("notices.family"))
    )


def _features(paragraphs: pa.Array) -> Columns:
    paragraph_indices, features = catalogue().ngrams.find(paragraphs)
    return {
        "features": to_list_array(
            features, np.searchsorted(paragraph_indices, np.arange(len(paragraphs) + 1))
        )
    }


def _detect_notices(model: LicenseModel, separator: bytes, texts: pa.Array) -> Columns:
    split = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), separator)
    text_indices = pc.list_parent_indices(split).to_numpy()
    text_offsets = split.offsets.to_numpy()
    paragraph_indices, features = model.catalogue.ngrams.find(split.flatten())
    paragraphs, starts, sizes = np.unique(
        paragraph_indices, return_index=True, return_counts=True
    )
    classes, confidence = model.classify(features, starts)

    notices: list[list[dict]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(classes != CLASSES.index(NONE)):
        paragraph_features = features[starts[i] :][: sizes[i]]
        text_index = text_indices[paragraphs[i]]
        notices[text_index].append(
            _confirm_with_template(model, CLASSES[classes[i]], paragraph_features)
            | {"paragraph": paragraphs[i] - text_offsets[text_index]}
            | {"confidence": confidence[i]}
        )
    return {"notices": notices}


def _confirm_with_template(
    model: LicenseModel, family: str, features: np.ndarray
) -> dict:
    template, share = model.catalogue.closest(
        features, None if family == UNKNOWN else family
    )
    confirmed = family != UNKNOWN and share >= MIN_TEMPLATE_SHARE
    return {
        "family": family if confirmed else UNKNOWN,
        "license": template.license if confirmed else None,
        "template_share": share,
        "confirmed": confirmed,
    }
