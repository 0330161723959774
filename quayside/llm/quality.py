"""Grade documents by ordinal regression with a cumulative logit link (McCullagh 1980).

A linear model over hashed text features scores each document, and ordered thresholds map the
score to grade probabilities: ``P(grade >= g) = sigmoid(score - threshold of g)``.
"""

from __future__ import annotations

import operator
import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from quayside.llm.batches import flat_map
from quayside.llm.corpus import texts
from quayside.llm.linear import SparseBinaryMatrix, minimize, sigmoid

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
MAX_EXAMPLES = 10_000
FEATURES_PER_PASS = 150
N_PASSES = 4
L1, L2 = 0.1, 0.3

# Stems are a word's 4- to 7-byte prefixes, read as integers and mapped to features by Fibonacci hashing.
STEM_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(4, 8)], np.uint64)
FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A feature's penalty multiplier is EVIDENCE_SCALE divided by its evidence, floored at MIN_PENALTY_SHARE.
EVIDENCE_SCALE = 5.0
MIN_PENALTY_SHARE = 0.1
# Penalize positive weights more, so that common words in a long text cannot outweigh low-quality signals.
MERIT_PENALTY_FACTOR = 10

# A ratio emits one feature for each bucket edge it exceeds. The edges double, so a mild quality issue
# shares most of its features with the extreme cases seen in training.
RATIO_BUCKET_EDGES = (0.01, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64)
SENTENCE_PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = {
    "upper": list(string.ascii_uppercase.encode()),
    "digit": list(string.digits.encode()),
    "mark": list(SENTENCE_PUNCTUATION.encode()),
    "symbol": [
        ord(char) for char in string.punctuation if char not in SENTENCE_PUNCTUATION
    ],
}
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _stem_hashes(words: list[bytes]) -> np.ndarray:
    """Hash each stem of the distinct ``words``, adding a second hash for stems shared by multiple words.

    A single word may match an offensive stem by coincidence, but several words with that stem rarely do.
    """
    prefixes = np.array(words, "S8").view("<u8")[:, None]
    stems = np.sort((prefixes & STEM_MASKS)[prefixes > STEM_MASKS >> 8])
    shared_stems = stems[1:][stems[1:] == stems[:-1]]
    return (np.append(stems, ~shared_stems) * FIBONACCI_MULTIPLIER) >> (
        64 - FEATURE_BITS
    )


def _composition_features(text: bytes, tokens: list[bytes]) -> list[bytes]:
    """Return bucketed feature names for a text's length, character class ratios and repetition ratios."""
    # Smooth the denominators to avoid extreme ratios for very short texts.
    n_bytes = len(text) + 40
    n_tokens = len(tokens) + 5
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = {
        name: byte_counts[byte_values].sum() / n_bytes
        for name, byte_values in BYTE_CLASSES.items()
    }
    ratios["stutter"] = sum(map(operator.eq, tokens, tokens[1:])) / n_tokens
    ratios["repeated"] = (
        len(tokens) - 2 - len(set(zip(tokens, tokens[1:], tokens[2:])))
    ) / n_tokens
    ratio_features = [
        f"{name}>{edge}".encode()
        for name, ratio in ratios.items()
        for edge in RATIO_BUCKET_EDGES
        if ratio > edge
    ]
    return [*ratio_features, f"length={len(tokens).bit_length()}".encode()]


def features(text: bytes) -> np.ndarray:
    """Return the distinct word, stem and composition feature hashes of a UTF-8 text. Blank text has none."""
    tokens = text.split()
    if not tokens:
        return np.empty(0, np.int32)
    words = list(set(text.lower().translate(PUNCTUATION_TO_SPACE).split()))
    crc_hashes = (
        np.fromiter(map(crc32, words + _composition_features(text, tokens)), np.uint32)
        % N_FEATURES
    )
    hashes = np.sort(np.append(crc_hashes, _stem_hashes(words)).astype(np.int32))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class QualityModel(NamedTuple):
    """Ordinal model with ascending ``grades``, a threshold for each but the lowest, and nonzero feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def judgement(
        self, text: Column, min_grade: float, min_probability: float = 0.5
    ) -> Column:
        """Return a struct column of ``expected_grade``, ``tail_probability`` and ``keep``.

        ``tail_probability`` is ``P(grade >= min_grade)``. Null and blank texts get the lowest grade
        and are never kept. A model trained on fewer than two distinct grades cannot rank texts, so
        it keeps all non-blank texts.
        """

        @arrow_udf("expected_grade double, tail_probability double, keep boolean")
        def predict(batch: pa.Array) -> pa.Array:
            weights = np.zeros(N_FEATURES)
            weights[self.features] = self.weights
            doc_features = (features(content.as_py() or b"") for content in batch)
            scores = np.array(
                [
                    weights[indices].sum() if len(indices) else -np.inf
                    for indices in doc_features
                ]
            )
            has_words = np.isfinite(scores)
            tail_probs = np.column_stack(
                [
                    has_words,
                    sigmoid(scores[:, None] - self.thresholds),
                    np.zeros(len(scores)),
                ]
            )
            min_grade_prob = tail_probs[
                :,
                np.searchsorted(self.grades, min_grade) if len(self.thresholds) else 0,
            ]
            lowest_grade = self.grades[0] if len(self.grades) else np.nan
            expected_grade = pa.array(
                lowest_grade + tail_probs[:, 1:-1] @ np.diff(self.grades),
                from_pandas=True,
            )
            return pa.StructArray.from_arrays(
                [
                    expected_grade,
                    min_grade_prob,
                    (min_grade_prob >= min_probability) & has_words,
                ],
                ["expected_grade", "tail_probability", "keep"],
            )

        return predict(text.cast("string").cast("binary"))


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (log gaps, then the highest threshold) to ascending thresholds."""
    return raw_thresholds[-1] - np.append(
        np.cumsum(np.exp(raw_thresholds[:-1])[::-1])[::-1], 0
    )


def _loss_gradients(
    scores: np.ndarray, raw_thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and raw thresholds."""
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
    )
    lower = cutpoints[levels]
    upper = cutpoints[levels + 1]
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_lower = sigmoid(lower - scores) + gap_term
    grad_upper = -sigmoid(scores - upper) - gap_term
    grad_cutpoints = (
        np.bincount(levels, grad_lower, len(cutpoints))
        + np.bincount(levels + 1, grad_upper, len(cutpoints))
    )[1:-1]
    return -(grad_lower + grad_upper), np.cumsum(grad_cutpoints) * np.append(
        -np.exp(raw_thresholds[:-1]), 1
    )


def evidence(examples: SparseBinaryMatrix, levels: np.ndarray) -> np.ndarray:
    """Return each feature's univariate log-likelihood gain over a baseline of level frequencies alone."""

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.log(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
        ).sum(axis=0)

    level_counts = np.bincount(levels)[:, None]
    feature_counts = np.array(
        [
            examples.transposed_times(levels == level)
            for level in range(len(level_counts))
        ]
    )
    seen = feature_counts.any(axis=0)
    gain = np.zeros(examples.n_columns)
    gain[seen] = (
        log_likelihood(feature_counts[:, seen])
        + log_likelihood(level_counts - feature_counts[:, seen])
        - log_likelihood(level_counts)
    )
    return gain


def fit_examples(
    examples: SparseBinaryMatrix, ratings: np.ndarray, l1: float = L1, l2: float = L2
) -> QualityModel:
    """Maximize the penalized likelihood, adding the best candidate features to the active set in each pass.

    The penalty is an adaptive elastic net (Zou and Zhang 2009). It decreases as a feature's
    :func:`evidence` increases, so spuriously correlated words get zero weight. The ``l2`` term spreads
    weight across predictive words that co-occur in training, so each also contributes on its own.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, int), np.empty(0))
    n_thresholds = len(grades) - 1
    feature_norms = np.sqrt(examples.transposed_times(np.ones(len(levels))) + 1)
    raw_thresholds = minimize(
        lambda params: _loss_gradients(np.zeros(len(levels)), params, levels)[1],
        np.zeros(n_thresholds),
    )
    weights = np.zeros(N_FEATURES)
    scores = np.zeros(len(levels))
    penalties = np.maximum(
        EVIDENCE_SCALE / np.maximum(evidence(examples, levels), 1e-3), MIN_PENALTY_SHARE
    )
    correlation_sign = np.sign(examples.transposed_times(levels - levels.mean()))
    for _ in range(N_PASSES):
        descent_slope = -correlation_sign * examples.transposed_times(
            _loss_gradients(scores, raw_thresholds, levels)[0]
        )
        priority = np.where(
            weights == 0, (descent_slope - l1 * penalties) / feature_norms, 0
        )
        candidates = np.flatnonzero(priority > 0)
        candidates = candidates[
            np.argsort(-priority[candidates], kind="stable")[:FEATURES_PER_PASS]
        ]
        active = np.union1d(np.flatnonzero(weights), candidates)
        active_matrix, penalty = examples.only(active), np.append(
            np.zeros(n_thresholds), penalties[active]
        )

        def gradient(
            params: np.ndarray,
            matrix: SparseBinaryMatrix = active_matrix,
            ridge: np.ndarray = l2 * penalty,
        ) -> np.ndarray:
            grad_scores, grad_thresholds = _loss_gradients(
                matrix.times(params[n_thresholds:]), params[:n_thresholds], levels
            )
            grad_ridge = ridge * np.where(
                params > 0, MERIT_PENALTY_FACTOR * params, params
            )
            return (
                np.append(grad_thresholds, matrix.transposed_times(grad_scores))
                + grad_ridge
            )

        raw_thresholds, weights[active] = np.split(
            minimize(
                gradient, np.append(raw_thresholds, weights[active]), l1 * penalty
            ),
            [n_thresholds],
        )
        scores = active_matrix.times(weights[active])
    return QualityModel(
        grades,
        _decode_thresholds(raw_thresholds),
        np.flatnonzero(weights),
        weights[weights != 0],
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l1: float = L1,
    l2: float = L2,
) -> QualityModel:
    """Fit a model on the documents that have a numeric ``grade`` in ``ratings``, where higher is better.

    At most ``max_examples`` rated documents are sampled by a hash of their id, and only their features
    are collected to the driver. Blank texts and ratings with a null id or grade are excluded. Each
    distinct grade of a document is one example. If several rows share an id, only one text is used.
    """
    valid_ratings = (
        ratings.select(col("doc_id").cast("long"), col("grade").cast("double"))
        .dropna()
        .distinct()
    )
    matched_ratings = valid_ratings.join(
        texts(docs).select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        max_examples
    )
    grouped_docs = (
        texts(docs).join(broadcast(sample), "doc_id").groupBy("doc_id", "grade")
    )
    features_df = flat_map(
        grouped_docs.agg(F.max("text").cast("binary").alias("text")),
        lambda doc_id, grade, text: [(doc_id, grade, features(text))],
        "doc_id bigint, grade double, features array<int>",
    )
    examples = (
        features_df.where(size("features") > 0)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    return fit_examples(
        SparseBinaryMatrix.of(examples["features"].to_numpy(), N_FEATURES),
        examples["grade"].to_numpy(),
        l1,
        l2,
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and :meth:`QualityModel.judgement` fields, without truncation or a shuffle.

    Rows with null ids and duplicate rows are preserved, ``min_probability`` is inclusive, other
    columns are ignored, and empty input returns an empty result.
    """
    prediction = model.judgement(col("text"), min_grade, min_probability).alias(
        "judged"
    )
    return texts(docs).select("doc_id", prediction).select("doc_id", "judged.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` marks as ``keep``, with all their original columns."""
    return docs.where(model.judgement(docs["text"], min_grade, min_probability)["keep"])
