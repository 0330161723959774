"""Detect license notices by classifying paragraphs and confirming each prediction against templates.

The classifier is a multinomial logistic regression over word unigrams and bigrams, with an L1 penalty
for sparsity. Class 0 is *unknown*, which covers ordinary text and licenses outside the known families.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress, filterfalse, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from quayside.llm.batches import flat_map
from quayside.llm.corpus import texts
from quayside.llm.license_templates import (
    LICENSE_CLAUSES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    build_notices,
    templates,
)
from quayside.llm.linear import SparseBinaryMatrix, minimize

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
BIAS_INDEX = 0
EXAMPLES_PER_FAMILY = 120
MAX_EXAMPLES = 5_000
MIN_EXAMPLES_PER_NGRAM = 4
HOLDOUT_INTERVAL = 4
L1_PENALTY = 0.1

SCAN_SCHEMA = (
    "doc_id bigint, n_paragraphs bigint, families array<string>, main_family string, findings array<struct<"
    "start: bigint, end: bigint, family: string, probability: double, similarity: double, confirmed: boolean>>"
)

# A paragraph ends at a blank line, or at a line break after a sentence. Wrapped lines are not split.
PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Context phrases added around a template when generating synthetic examples.
SUBJECTS = (
    "",
    "",
    "This work is",
    "This file is",
    "The code is",
    "This program is free software,",
    "Content is",
)
VERBS = ("", "licensed", "released", "distributed", "made available", "published")
ENDINGS = (
    "",
    "",
    "version 2",
    "or any later version",
    "International License",
    "see the LICENSE file for details",
)


class Finding(NamedTuple):
    """A paragraph's UTF-8 byte offsets and its predicted license family."""

    start: int
    end: int
    family: str
    probability: float
    similarity: float
    confirmed: bool


def _tokenize(paragraph: bytes) -> list[bytes]:
    """Split into lowercase words, dropping numbers because versions and years do not affect the family."""
    return list(
        filterfalse(
            bytes.isdigit, paragraph.lower().translate(PUNCTUATION_TO_SPACE).split()
        )
    )


def _ngrams(paragraph: bytes) -> Iterator[bytes | tuple[bytes, bytes]]:
    words = _tokenize(paragraph)
    return chain(words, pairwise(words))


def _extract_features(paragraph: bytes, vocabulary: dict) -> set[int]:
    return {BIAS_INDEX, *map(vocabulary.get, _ngrams(paragraph))} - {None}


def find_paragraph_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the start and end byte offsets of each non-blank paragraph."""
    boundaries = [
        0,
        *chain.from_iterable(match.span() for match in PARAGRAPH_BREAK.finditer(text)),
        len(text),
    ]
    return [
        (start, end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
        if text[start:end].strip()
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class LicenseModel(NamedTuple):
    """License classifier with calibrated ``weights`` per ``vocabulary`` n-gram and class, and templates per family."""

    classes: list[str]
    vocabulary: dict[bytes | tuple[bytes, bytes], int]
    weights: np.ndarray
    templates: dict[str, list[bytes]]

    def probabilities(self, features: Sequence[set[int]]) -> np.ndarray:
        """Return one row of class probabilities for each paragraph's feature set."""
        offsets = np.cumsum([0, *map(len, features)])[:-1]
        return _softmax(
            np.add.reduceat(self.weights[list(chain.from_iterable(features))], offsets)
        )

    def classify(self, paragraph: str) -> dict[str, float]:
        """Return the probability of each class for a single paragraph."""
        return dict(
            zip(
                self.classes,
                self.probabilities(
                    [_extract_features(paragraph.encode(), self.vocabulary)]
                )[0],
            )
        )

    def closest_template(self, paragraph: bytes, family: str) -> tuple[float, bytes]:
        """Return ``(similarity, template)`` for the family's best-matching template.

        Similarity is the fraction of the template's bigrams that occur in the paragraph.
        """
        paragraph_bigrams = set(pairwise(_tokenize(paragraph)))
        candidates = (
            (set(pairwise(_tokenize(template))), template)
            for template in self.templates.get(family, ())
        )
        scored = (
            (len(bigrams & paragraph_bigrams) / len(bigrams), len(bigrams), template)
            for bigrams, template in candidates
        )
        similarity, _, template = max(scored, default=(0.0, 0, b""))
        return similarity, template

    def proposals(
        self, paragraph: bytes, min_probability: float, min_similarity: float
    ) -> Iterator[tuple]:
        """Yield ``(family, probability, similarity, confirmed)`` for a paragraph's most likely families.

        A paragraph may contain multiple notices, so after each confirmed match it is reclassified
        without that template's n-grams. An unconfirmed prediction is yielded only on the first attempt.
        """
        features = _extract_features(paragraph, self.vocabulary)
        remaining_classes = list(range(1, len(self.classes)))
        for attempt in range(len(remaining_classes)):
            (probs,) = self.probabilities([features])
            if 1 - probs[0] < min_probability:
                return
            best_class = remaining_classes.pop(probs[remaining_classes].argmax())
            similarity, template = self.closest_template(
                paragraph, self.classes[best_class]
            )
            confirmed = similarity >= min_similarity
            if confirmed or attempt == 0:
                yield self.classes[best_class], probs[best_class], similarity, confirmed
            if not confirmed:
                return
            features -= _extract_features(template, self.vocabulary) - {BIAS_INDEX}


def generate_examples(seed: int = 0) -> list[tuple[str, str]]:
    """Generate labeled paragraphs: raw and augmented templates, hard negatives and random-word negatives."""
    rng = random.Random(seed)
    filler_words = " ".join(
        [*chain.from_iterable(LICENSE_CLAUSES.values()), *SUBJECTS, *VERBS, *ENDINGS]
    ).split()

    def sample_filler() -> str:
        return " ".join(rng.choices(filler_words, k=rng.choice((0, 0, 0, 3, 10, 30))))

    def augment(text: str) -> str:
        words = text.split()
        kept_words = [word for word in words if len(words) < 12 or rng.random() > 0.1]
        return " ".join(
            [
                sample_filler(),
                rng.choice(SUBJECTS),
                rng.choice(VERBS),
                *kept_words,
                rng.choice(ENDINGS),
            ]
        )

    positives = [
        (augment(family_templates[i % len(family_templates)]), family)
        for family, family_templates in templates().items()
        for i in range(EXAMPLES_PER_FAMILY)
    ]
    other_notices = [
        notice for name in OTHER_LICENSE_NAMES for notice in build_notices(name)
    ] + ["SPDX-License-Identifier: Zlib"]
    hard_negatives = [
        (
            augment(rng.choice(rng.choice([other_notices, HARD_NEGATIVES, [""]]))),
            UNKNOWN,
        )
        for _ in positives
    ]
    word_pool = [
        *filler_words,
        *" ".join(chain.from_iterable(templates().values())).split(),
    ]
    # A separator token prevents the sampled words from accidentally forming template bigrams.
    random_negatives = [
        (" x ".join(rng.choices(word_pool, k=rng.choice((0, 1, 2, 4, 8, 16)))), UNKNOWN)
        for _ in positives
    ]
    raw_positives = [
        (template, family)
        for family, family_templates in templates().items()
        for template in family_templates
    ]
    return positives + hard_negatives + random_negatives + raw_positives


def _logits(examples: SparseBinaryMatrix, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([examples.times(column) for column in weights.T])


def _calibrate(
    weights: np.ndarray, holdout: SparseBinaryMatrix, labels: np.ndarray
) -> np.ndarray:
    """Fit a temperature and an unknown-class offset on the holdout set and apply them to the weights."""
    logits = _logits(holdout, weights)
    is_unknown = np.eye(weights.shape[1])[0]
    # Label smoothing, as in Platt scaling, keeps the scale finite when the holdout set has no errors.
    targets = (labels * len(labels) + 1) / (len(labels) + labels.shape[1])

    def gradient(params: np.ndarray) -> np.ndarray:
        error = _softmax(np.exp(params[0]) * logits + params[1] * is_unknown) - targets
        return np.array([np.exp(params[0]) * (error * logits).sum(), error[:, 0].sum()])

    log_scale, offset = minimize(gradient, np.zeros(2), rate=0.05)
    calibrated = np.exp(log_scale) * weights
    calibrated[BIAS_INDEX] += offset * is_unknown
    return calibrated


def fit_examples(examples: Iterable[tuple[str, str]]) -> LicenseModel:
    """Fit the classifier on a training split of the labeled paragraphs and calibrate it on the holdout."""
    examples = sorted(examples)
    random.Random(0).shuffle(examples)
    classes = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
    encoded_templates = {
        family: [template.encode() for template in family_templates]
        for family, family_templates in templates().items()
    }
    ngram_counts = Counter(
        ngram
        for paragraph, _ in examples
        for ngram in dict.fromkeys(_ngrams(paragraph.encode()))
    )
    frequent_ngrams = (
        ngram
        for ngram, n_examples in ngram_counts.items()
        if n_examples >= MIN_EXAMPLES_PER_NGRAM
    )
    vocabulary = {
        ngram: index
        for index, ngram in enumerate(frequent_ngrams, start=BIAS_INDEX + 1)
    }
    features = [
        sorted(_extract_features(paragraph.encode(), vocabulary))
        for paragraph, _ in examples
    ]
    labels = np.eye(len(classes))[[classes.index(family) for _, family in examples]]
    n_holdout = len(examples) // HOLDOUT_INTERVAL
    n_features = len(vocabulary) + 1
    train_matrix = SparseBinaryMatrix.of(features[n_holdout:], n_features)

    def gradient(weights: np.ndarray) -> np.ndarray:
        error = _softmax(_logits(train_matrix, weights)) - labels[n_holdout:]
        return np.column_stack(
            [train_matrix.transposed_times(column) for column in error.T]
        )

    # Paragraphs should default to unknown, so initialize the bias toward that class and do not penalize it.
    initial_weights = np.zeros((n_features, len(classes)))
    penalty = np.full((n_features, 1), L1_PENALTY)
    initial_weights[BIAS_INDEX, 0], penalty[BIAS_INDEX] = np.log(len(examples)), 0
    weights = minimize(gradient, initial_weights, penalty, steps=120)
    weights = _calibrate(
        weights,
        SparseBinaryMatrix.of(features[:n_holdout], n_features),
        labels[:n_holdout],
    )
    return LicenseModel(classes, vocabulary, weights, encoded_templates)


def fit_license_model(
    labeled_df: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> LicenseModel:
    """Train on synthetic examples plus at most ``max_examples`` labeled rows of ``text`` and ``family``.

    Rows with a null in either column are skipped. A family without templates can be predicted but never confirmed.
    """
    user_examples = []
    if labeled_df is not None:
        valid_df = labeled_df.select("text", "family").dropna().distinct()
        user_examples = (
            valid_df.orderBy(xxhash64("text", "family")).limit(max_examples).collect()
        )
    return fit_examples([*generate_examples(), *map(tuple, user_examples)])


def main_family(confirmed: Sequence[str]) -> str | None:
    """Return the most frequent family, breaking ties by first occurrence.

    Any other family takes precedence over proprietary, since open licenses often begin with "All rights reserved".
    """
    counts = Counter(confirmed)
    return max(
        counts, key=lambda family: (family != PROPRIETARY, counts[family]), default=None
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_paragraphs``, confirmed ``families``, :func:`main_family` and ``findings``.

    Every paragraph is classified, without truncation or a shuffle. A paragraph is a finding if its
    probability of not being unknown is at least ``min_probability``. The finding is confirmed if the
    paragraph contains at least ``min_similarity`` of the bigrams of a template of the predicted family.

    Null or blank text has no paragraphs. Rows with null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty result.
    """

    def scan_document(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        spans = find_paragraph_spans(text)
        probs = model.probabilities(
            [
                _extract_features(text[start:end], model.vocabulary)
                for start, end in spans
            ]
        )
        findings = [
            Finding(start, end, *prediction)
            for start, end in compress(spans, 1 - probs[:, 0] >= min_probability)
            for prediction in model.proposals(
                text[start:end], min_probability, min_similarity
            )
        ]
        confirmed = [finding.family for finding in findings if finding.confirmed]
        yield doc_id, len(spans), sorted(set(confirmed)), main_family(
            confirmed
        ), findings

    return flat_map(
        texts(docs).select("doc_id", col("text").cast("binary")),
        scan_document,
        SCAN_SCHEMA,
    )
