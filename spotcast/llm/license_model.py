"""Sparse logistic regression over word n-grams that classifies paragraphs by licence family."""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from spotcast.llm import license_templates as known
from spotcast.llm.fitting import log_softmax, minimise
from spotcast.llm.words import NON_ALPHANUMERIC, Words, split_words
from spotcast.market import SEED

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *(known.NAMES | known.WORDINGS))
# A family is predicted only above the confidence threshold that achieves this holdout precision.
TARGET_PRECISION = 0.98

# Stop words. N-grams made up only of these occur in any long paragraph and are not features.
_FUNCTION_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
)
_COPYRIGHT_LINE = "Copyright (c) 2020 The Authors."
_PENALTY = 0.05


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence name or an excerpt of its standard text."""

    family: str
    license: str
    text: str


@dataclass(frozen=True)
class Ngrams:
    """The feature vocabulary, stored as sorted unigram and bigram hashes."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Ngrams":
        """Build a vocabulary from ``texts``, excluding n-grams made up only of stop words."""
        words = _words(pa.array(texts))
        is_content = ~np.isin(words.hashes, _words(pa.array([_FUNCTION_WORDS])).hashes)
        starts, bigrams = words.windows(2)
        return cls(
            np.union1d(
                words.hashes[is_content],
                bigrams[is_content[starts] | is_content[starts + 1]],
            )
        )

    def find(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(paragraph, feature)`` matches as two index arrays."""
        words = _words(paragraphs)
        # Prefilter on the low 16 hash bits to reject nearly all n-grams before the binary search.
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.hashes.astype(np.uint16)] = True
        matches = []
        for starts, hashes in (words.windows(1), words.windows(2)):
            candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
            features = np.searchsorted(self.hashes[:-1], hashes[candidates])
            is_match = self.hashes[features] == hashes[candidates]
            matches.append(
                words.owners[starts[candidates[is_match]]] << 32 | features[is_match]
            )
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        """Return a dense binary feature matrix with one row per text. Intended for small inputs."""
        feature_matrix = np.zeros((len(texts), len(self.hashes)))
        feature_matrix[self.find(pa.array(texts, pa.string()))] = 1
        return feature_matrix


@dataclass(frozen=True)
class Catalogue:
    """The feature vocabulary and the templates used to verify predictions."""

    ngrams: Ngrams
    templates: Sequence[LicenseTemplate]
    template_ngrams: np.ndarray

    def closest(
        self, features: np.ndarray, family: str | None = None
    ) -> tuple[LicenseTemplate, float]:
        """Return the best-matching template and its n-gram coverage, optionally within ``family``.

        Ties are broken in favour of versioned templates, then the longest.
        """
        sizes = self.template_ngrams.sum(axis=1)
        coverage = self.template_ngrams[:, features].sum(axis=1) / sizes
        eligible = [family in (None, template.family) for template in self.templates]
        versioned = [template.license != template.family for template in self.templates]
        best_idx = np.lexsort([sizes, versioned, coverage, eligible])[-1]
        return self.templates[best_idx], float(coverage[best_idx])


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by feature and class, and the confidence threshold to predict a family."""

    catalogue: Catalogue
    weights: np.ndarray
    bias: np.ndarray
    min_confidence: float

    def classify(
        self, features: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict each paragraph's class and probability, given its feature offset in ``starts``.

        A probable notice whose family is below the confidence threshold is labelled ``unknown``,
        with the probability that it is a notice.
        """
        probs = np.exp(
            log_softmax(np.add.reduceat(self.weights[features], starts) + self.bias)
        )
        labels = probs.argmax(axis=1)
        confidence = probs.max(axis=1)
        notice_prob = 1 - probs[:, CLASSES.index(NONE)]
        is_uncertain = (notice_prob > 0.5) & (confidence < self.min_confidence)
        labels[is_uncertain], confidence[is_uncertain] = (
            CLASSES.index(UNKNOWN),
            notice_prob[is_uncertain],
        )
        return labels, confidence


@cache
def catalogue() -> Catalogue:
    """Build the feature vocabulary and templates for the supported licences."""
    templates = [*_iter_templates(known.NAMES), *_iter_templates(known.WORDINGS)]
    texts = [template.text for template in templates]
    ngrams = Ngrams.of(
        [*texts, *(text for text, *_ in _base_examples()), _COPYRIGHT_LINE]
    )
    return Catalogue(ngrams, templates, ngrams.matrix(texts).astype(bool))


def fit_on_examples(prose_features: Sequence[Sequence[int]] = ()) -> LicenseModel:
    """Train on augmented notices, hard negatives and the features of ordinary paragraphs.

    An initial fit holds out some wordings entirely. Its holdout predictions calibrate temperature
    scaling (Guo et al., 2017) and the confidence threshold below which a notice is ``unknown``.
    The weights are then refitted on the full dataset.
    """
    texts, class_names, holdout_flags = zip(
        *_augmented_examples(random.Random(SEED)), strict=True
    )
    feature_matrix = catalogue().ngrams.matrix([*texts, *[""] * len(prose_features)])
    for row, features in zip(feature_matrix[len(texts) :], prose_features, strict=True):
        row[list(features)] = 1
    feature_matrix = np.column_stack([feature_matrix, np.ones(len(feature_matrix))])
    labels = np.array(
        [CLASSES.index(name) for name in [*class_names, *[NONE] * len(prose_features)]]
    )
    is_holdout = np.append(holdout_flags, np.arange(len(prose_features)) % 5 == 0)

    logits = feature_matrix[is_holdout] @ _fit_weights(
        feature_matrix[~is_holdout], labels[~is_holdout]
    )
    temperature = _fit_temperature(logits, labels[is_holdout])
    min_confidence = _fit_confidence_threshold(logits / temperature, labels[is_holdout])
    weights = _fit_weights(feature_matrix, labels) / temperature
    return LicenseModel(catalogue(), weights[:-1], weights[-1], min_confidence)


def _fit_weights(feature_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    one_hot = np.eye(len(CLASSES))[labels]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(feature_matrix @ weights)
        loss = _PENALTY * np.vdot(weights, weights) / 2 - np.vdot(one_hot, log_probs)
        return (
            loss,
            feature_matrix.T @ (np.exp(log_probs) - one_hot) + _PENALTY * weights,
        )

    return minimise(
        loss_and_gradient, np.zeros((feature_matrix.shape[1], len(CLASSES)))
    )


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    def negative_log_likelihood(temperature: float) -> float:
        return -log_softmax(logits / temperature)[np.arange(len(labels)), labels].sum()

    return min(np.geomspace(0.25, 4, 33), key=negative_log_likelihood)


def _fit_confidence_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    probs = np.exp(log_softmax(logits))
    has_family = probs.argmax(axis=1) > CLASSES.index(UNKNOWN)
    confidence = probs.max(axis=1)[has_family]
    correct = (probs.argmax(axis=1) == labels)[has_family]
    for threshold in np.linspace(0.5, 0.99, 50):
        if (
            correct[confidence >= threshold].sum()
            >= TARGET_PRECISION * (confidence >= threshold).sum()
        ):
            break
    return float(threshold)


def _base_examples() -> Iterator[tuple[str, str, bool]]:
    """Yield ``(text, label, is_holdout)`` for each example before augmentation."""
    holdout = {
        *known.NOTICE_TEMPLATES[2::4],
        *known.OTHER_LICENSE_NAMES[2::4],
        *known.HARD_NEGATIVES[2::4],
    }
    names = [
        (template.text, template.family) for template in _iter_templates(known.NAMES)
    ]
    for name, family in [
        *names,
        *[(name, UNKNOWN) for name in known.OTHER_LICENSE_NAMES],
    ]:
        for notice in known.NOTICE_TEMPLATES:
            yield notice.format(name), family, notice in holdout or name in holdout
    excerpts = [
        (template.text, template.family) for template in _iter_templates(known.WORDINGS)
    ]
    for text, name in [
        *excerpts,
        *[(text, NONE) for text in (*known.HARD_NEGATIVES, "")],
    ]:
        yield from [(text, name, text in holdout)] * len(known.NOTICE_TEMPLATES)


def _augmented_examples(rng: random.Random) -> Iterator[tuple[str, str, bool]]:
    """Yield each base example, then a variant with a prepended sentence and random word dropout."""
    for text, label, is_holdout in _base_examples():
        yield text, label, is_holdout
        words = text.split()
        if len(words) > 5 and rng.random() < 0.3:
            del words[rng.randrange(len(words))]
        # Open licences are often granted right after a reservation of rights.
        rights_notice = "" if label == NONE else "All rights reserved."
        prefixes = [
            _COPYRIGHT_LINE,
            f"{_COPYRIGHT_LINE} {rights_notice}",
            *known.HARD_NEGATIVES,
        ]
        weights = [5, 3, *[1] * len(known.HARD_NEGATIVES)]
        yield " ".join([*rng.choices(prefixes, weights), *words]), label, is_holdout


def _iter_templates(
    texts_by_family: Mapping[str, Mapping[str, Sequence[str]]],
) -> Iterator[LicenseTemplate]:
    for family, licenses in texts_by_family.items():
        for license_id, texts in licenses.items():
            yield from (LicenseTemplate(family, license_id, text) for text in texts)


def _words(texts: pa.Array) -> Words:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)
