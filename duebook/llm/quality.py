"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Good and bad documents are each modelled as a Gaussian over transformed full-text statistics.
Following Friedman, "Regularized Discriminant Analysis" (1989), each class covariance is shrunk
towards the pooled covariance and then towards a diagonal, so it stays invertible with few labels.
Fitting needs only counts, sums and sums of products, aggregated across tasks over all labelled rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_lists, as_matrix, make_text_udf
from duebook.llm.frames import aggregate_arrays
from duebook.llm.words import Words, is_letter
from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialize

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "line_breaks",
    "short_words",
    "unlettered_words",
    "clause_ends",
    "symbol_ends",
    "repeated_words",
    "repeated_trigrams",
)
_MIN_VARIANCE = 1e-6


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text, applying log to sizes and arcsine square root to ratios.

    Both transforms are variance-stabilising, which suits the Gaussian assumption.
    """
    words = Words(texts)
    codes = words.codes
    first_byte = words.codes[words.starts]
    last_byte = words.codes[words.ends - 1]
    num_words = np.maximum(words.counts, 1)
    num_bytes = np.maximum(words.sum_words(words.lengths), 1)
    ends_clause = np.isin(last_byte, list(b".,;:?"))
    num_trigrams = np.maximum(words.counts - 2, 1)
    num_distinct_trigrams = np.maximum(
        [len(shingles) for shingles in words.shingle_sets(3)], 1
    )
    ratios = [
        words.count_bytes(codes - ord("A") < 26) / num_bytes,
        words.count_bytes(codes - ord("0") < 10) / num_bytes,
        np.minimum(words.count_bytes(codes == ord("\n")) / num_words, 1),
        words.sum_words((words.lengths <= 3) & is_letter(first_byte)) / num_words,
        words.sum_words(~is_letter(first_byte) & ~is_letter(last_byte)) / num_words,
        words.sum_words(ends_clause) / num_words,
        words.sum_words(
            ~(is_letter(last_byte) | ends_clause | (last_byte - ord("0") < 10))
        )
        / num_words,
        words.sum_words(words.repeats()) / num_words,
        1 - num_distinct_trigrams / num_trigrams,
    ]
    log_sizes = [np.log1p(words.counts), np.log(num_bytes / num_words)]
    return np.column_stack([*log_sizes, *np.arcsin(np.sqrt(ratios))])


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` array for the full text. Null text is treated as empty."""

    def statistics(texts: pa.Array) -> pa.Array:
        return as_lists(compute_statistics(texts))

    return make_text_udf(statistics, "array<double>")(text)


@dataclass(frozen=True)
class Gaussian:
    """A per-class Gaussian. The covariance is factored once, so scoring is a matrix multiply."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def factored(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        log_weight = np.log(prior) - np.log(cholesky.diagonal()).sum()
        return cls(mean, np.linalg.inv(cholesky), log_weight)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        whitened = (features - self.mean) @ self.inverse_cholesky.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build the model from the ``compute_moments`` output for the bad and good classes."""
        counts, means, scatters = zip(*map(_center_moments, moments))
        total, overall_mean, overall_scatter = _center_moments(moments.sum(axis=0))
        pooled_cov = sum(scatters) / max(total, 1)
        diagonal_cov = np.diag(overall_scatter.diagonal() / max(total, 1))
        ridge = _MIN_VARIANCE * np.eye(len(overall_mean))
        classes = []
        for count, mean, scatter in zip(counts, means, scatters):
            mean, class_cov = (
                (mean, scatter / count) if count else (overall_mean, pooled_cov)
            )
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            covariance = (
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov + ridge
            )
            classes.append(
                Gaussian.factored(mean, covariance, (count + 1) / (total + 2))
            )
        return cls(*classes)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability (0 to 1) that a text is good, given its ``text_statistics``."""

        def quality_score(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(as_matrix(rows)))

        return F.arrow_udf(quality_score, "double")(statistics)


def compute_moments(features: np.ndarray) -> np.ndarray:
    """Return the row count, sums and sums of products as one matrix, additive across tasks."""
    augmented = np.column_stack([np.ones(len(features)), features])
    return augmented.T @ augmented


def _center_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / max(count, 1)
    return count, mean, moments[1:, 1:] - count * np.outer(mean, mean)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.02
) -> QualityModel:
    """Fit on all ``doc_stats`` rows (doc_id, statistics) that have ``labels`` (doc_id, quality).

    ``pooling`` weights the pooled covariance and ``shrinkage`` weights the diagonal.

    Only labels 0 and 1 with a non-null id are used. Labels are deduplicated, a document with both
    labels counts in both classes, and duplicate documents count once per occurrence. If a class is
    empty, every score is the smoothed fraction of good documents, or 0.5 with no labels. Other
    columns are ignored.
    """
    matrix_size = len(STATISTICS) + 1

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        moments = np.zeros((2, matrix_size, matrix_size))
        for batch in batches:
            features, quality = (
                as_matrix(batch["statistics"]),
                batch["quality"].to_numpy(),
            )
            moments += [compute_moments(features[quality == label]) for label in (0, 1)]
        return {"moments": moments.ravel()}

    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    examples = lookup_join(
        doc_stats.select("doc_id", "statistics"),
        valid_labels.distinct(),
        "doc_id",
        "inner",
    )
    # Without the checkpoint, a task that also computes the statistics would need two Python workers.
    totals = aggregate_arrays(
        materialize(examples.drop("doc_id")), accumulate_moments, dtype=np.float64
    )
    moments = totals.get("moments", np.zeros(2 * matrix_size * matrix_size)).reshape(
        2, matrix_size, matrix_size
    )
    return QualityModel.from_moments(moments, pooling, shrinkage)
