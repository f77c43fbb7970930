"""Document quality scoring using regularised quadratic discriminant analysis on text statistics.

Good and bad documents are each modelled as a Gaussian. Both covariances are shrunk, first towards
the pooled covariance and then towards its diagonal, so that they stay invertible with few labels or
constant features. Fitting is one aggregation over all labelled rows, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, posexplode_outer

from tidetally.llm.blocks import to_list_array, map_texts
from tidetally.llm.characters import (
    CharacterBuffer,
    SpanHashes,
    runs,
    expand_groups,
    count_hashes_by_group,
)
from tidetally.operators.spreading import prefilter_by_keys

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "words_without_a_first_letter",
    "words_ending_in_a_symbol",
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
)
_CHARACTER_CLASSES = (
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:'’\"()。、，\-]",
    r"\s",
)
_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _STOP, _SPACE = range(len(_CHARACTER_CLASSES) + 1)
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3
# Smoothing terms added to each ratio's denominator to avoid extreme values for very short texts.
_PRIOR_WORDS = 4
_PRIOR_CHARACTERS = 24
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, factorising the covariance once for reuse during scoring."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return each point's log density, up to a constant that depends only on the dimension."""
        whitened = np.einsum("ij,nj->ni", self.whitener, points - self.mean)
        return np.log(np.diag(self.whitener)).sum() - 0.5 * np.square(whitened).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good document, and the (bad, good) class densities, if fitted."""

    prior_log_odds: float
    densities: tuple[Gaussian, Gaussian] | None

    def score(self, text: Column | str) -> Column:
        """Return the probability that each document is good, based on its full text.

        Identical texts get the same score, and null is scored using the statistics of an empty text.
        No other column is read, and an empty table produces no scores.
        """
        return map_texts(
            text,
            lambda texts: self.probabilities(compute_text_statistics(texts)),
            "double",
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the quality score for each feature row from `compute_text_statistics`."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.densities:
            bad, good = self.densities
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, pooling: float = 0.2, ridge: float = 0.1
) -> QualityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `pooling` and `ridge` are the weights of the two shrinkage targets; `ridge` must exceed 0. Null
    ids, other labels and other columns are ignored, and rows are not deduplicated. If either class
    is missing, every text scores (good + 1) / (labelled + 2), which is 0.5 without labels.
    """
    labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", col("quality").cast("int")
    )
    labelled = prefilter_by_keys(documents.select("doc_id", "text"), labels, "doc_id")
    features = map_texts("text", _compute_statistics_lists, "array<double>").alias(
        "statistics"
    )
    moments = _compute_class_moments(
        labelled.select("doc_id", features).join(labels, "doc_id")
    )

    counts = moments[:, -1, -1]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)
    means = moments[:, -1, :-1] / counts[:, None]
    covariances = (
        moments[:, :-1, :-1] / counts[:, None, None]
        - means[:, :, None] * means[:, None]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    diagonal = np.diag(np.diag(pooled) + _MIN_VARIANCE)
    regularised = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + ridge * diagonal
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, regularised)))


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Compute a row of `STATISTICS` per text, taking logs of sizes and square roots of ratios."""
    characters = CharacterBuffer(texts)
    char_classes = characters.classes(_CHARACTER_CLASSES)
    bin_offsets = np.repeat(
        np.arange(len(texts)) * (_SPACE + 1), np.diff(characters.bounds)
    )
    class_counts = np.bincount(bin_offsets + char_classes[1:]).reshape(
        len(texts), _SPACE + 1
    )
    non_space_counts = class_counts[:, :_SPACE].sum(axis=1)

    starts, ends = runs(char_classes != _SPACE)
    num_words = np.diff(characters.firsts(starts))
    text_indices, word_positions = expand_groups(num_words)
    word_hashes = SpanHashes(characters.lowered).of(starts, ends)
    phrase_ends = np.flatnonzero(word_positions >= _PHRASE_WORDS - 1) + 1
    phrase_hashes = SpanHashes(word_hashes).of(phrase_ends - _PHRASE_WORDS, phrase_ends)

    def count_per_text(item_text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(item_text_indices, minlength=len(texts))

    def count_repeats(item_text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return count_per_text(item_text_indices) - count_per_text(
            count_hashes_by_group(item_text_indices, hashes)[0]
        )

    character_counts = class_counts[:, [_CAPITAL, _DIGIT, _STOP, _SYMBOL]]
    word_counts = np.column_stack(
        [
            count_per_text(text_indices[ends - starts <= _SHORT_WORD_LENGTH]),
            count_per_text(
                text_indices[
                    (char_classes[starts] != _LETTER)
                    & (char_classes[starts] != _CAPITAL)
                ]
            ),
            count_per_text(text_indices[char_classes[ends - 1] == _SYMBOL]),
            count_per_text(
                text_indices[
                    (word_hashes == np.roll(word_hashes, 1)) & (word_positions > 0)
                ]
            ),
            count_repeats(text_indices, word_hashes),
            count_repeats(text_indices[phrase_ends - 1], phrase_hashes),
        ]
    )
    return np.column_stack(
        [
            np.log1p(num_words),
            np.log((non_space_counts + _PRIOR_CHARACTERS) / (num_words + _PRIOR_WORDS)),
            np.sqrt(character_counts / (non_space_counts[:, None] + _PRIOR_CHARACTERS)),
            np.sqrt(word_counts / (num_words[:, None] + _PRIOR_WORDS)),
        ]
    )


def _compute_statistics_lists(texts: list[str]) -> pa.ListArray:
    return to_list_array(
        compute_text_statistics(texts).ravel(), [len(STATISTICS)] * len(texts)
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products v v' per class, where v is the feature vector with a 1 appended."""
    size = len(STATISTICS) + 1
    vectors = examples.select(
        "quality", array_append("statistics", 1.0).alias("vector")
    )
    products = [F.sum(col("value") * col("vector")[column]) for column in range(size)]
    # With a non-outer explode, the optimiser would infer a filter that recomputes the statistics.
    sums = (
        vectors.select("*", posexplode_outer("vector").alias("row", "value"))
        .groupBy("quality", "row")
        .agg(array(*products))
    )
    moments = np.zeros((2, size, size))
    for quality, row, values in sums.collect():
        moments[quality, row] = values
    return moments
