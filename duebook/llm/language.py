"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts per language, and prediction broadcasts the resulting
log-probability matrix. No text is shuffled, and the matrix size is independent of the corpus size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    as_strings,
    lengths_to_offsets,
    slice_batches,
    make_text_udf,
)
from duebook.llm.frames import aggregate_arrays, with_fields

UNDETERMINED = "und"
# Limits the matrix to 256 MB, which fits 256 languages with the default number of buckets.
_MAX_MATRIX_CELLS = 1 << 25
_WINDOW_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class SparseBatch:
    """Hashed n-grams of consecutive texts in compressed sparse row (CSR) form, with all values 1.

    ``buckets`` has one row per n-gram length and one column per character. ``starts`` holds the
    column offset of each text in ``rows``.
    """

    rows: slice
    starts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class Ngrams:
    """Feature hasher that maps n-grams of 1 to ``longest`` characters to 2 ** ``bits`` buckets.

    Text is lowercased and non-letters are treated as spaces. N-grams containing only spaces map to
    bucket 0, which the model ignores.
    """

    longest: int = 3
    bits: int = 17

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def batches(self, texts: list[str]) -> Iterator[SparseBatch]:
        """Yield the texts' n-grams in fixed-size windows. A long text spans several windows."""
        padding = " " * self.longest
        padded_texts = [padding + text.lower() for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded_texts])
        stream = "".join([*padded_texts, padding])
        for start in range(0, offsets[-1], _WINDOW_CHARACTERS):
            stop = min(start + _WINDOW_CHARACTERS, offsets[-1])
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            buckets = self._buckets(stream[start : stop + self.longest - 1])
            yield SparseBatch(rows, np.maximum(offsets[rows] - start, 0), buckets)

    def _buckets(self, window: str) -> np.ndarray:
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        code_points = code_points * self._is_letter.take(code_points)
        num_positions = len(code_points) - self.longest + 1
        buckets = np.empty((self.longest, num_positions), np.intp)
        rolling_hash = np.zeros(num_positions, np.uint32)
        for length in range(self.longest):
            rolling_hash += code_points[length : length + num_positions]
            rolling_hash *= 0x9E3779B1
            # A per-length multiplier distinguishes an n-gram from its space-prefixed form.
            buckets[length] = (rolling_hash * (2 * length + 1)) >> (32 - self.bits)
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    """Fitted naive Bayes parameters. ``log_probabilities`` has shape (languages, buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: Ngrams


def fit_language_model(
    docs: DataFrame, *, ngrams: Ngrams = Ngrams(), smoothing: float = 0.5
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of each full ``text``, labeled by ``lang``.

    Rows with a null in either column are skipped, duplicate rows are counted every time, and other
    columns are ignored. Empty input gives a model with no languages. Raises ``ValueError`` if there
    are too many languages to broadcast the model; lower ``ngrams.bits`` to allow more.
    """
    examples = docs.select(F.col("lang").cast("string"), "text").dropna()
    num_buckets = 1 << ngrams.bits
    if (
        docs.select("lang").dropna().distinct().count() * num_buckets
        > _MAX_MATRIX_CELLS
    ):
        raise ValueError(f"too many languages for {num_buckets} buckets each")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        """Return one array per language: the bucket counts followed by the document count."""
        language_counts: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches):
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = as_strings(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                if language not in language_counts:
                    language_counts[language] = np.zeros(num_buckets + 1, np.int64)
                language_counts[language][num_buckets] += len(texts)
                for sparse in ngrams.batches(texts):
                    np.add.at(language_counts[language], sparse.buckets.ravel(), 1)
        return language_counts

    language_counts = aggregate_arrays(examples, count_ngrams)
    counts = np.array(list(language_counts.values()), np.float64).reshape(
        len(language_counts), num_buckets + 1
    )
    ngram_counts = counts[:, :num_buckets]
    doc_counts = counts[:, num_buckets]
    ngram_counts[:, 0] = 0
    seen = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen] + smoothing
    log_probabilities = np.zeros(ngram_counts.shape)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageModel(tuple(language_counts), log_priors, log_probabilities, ngrams)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score``.

    Predictions use the full ``text``. A text that is null or has no letters is ``UNDETERMINED``
    with score 0, as is every text if the model has no languages. Ties go to the first language in
    code point order. All rows and columns are preserved, except that existing columns with the two
    output names are replaced.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    ngrams = model.ngrams

    def identify_language(column: pa.Array) -> pa.Array:
        texts = as_strings(column)
        predictions = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        if languages:
            log_scores = np.tile(log_priors[:, None], len(texts))
            for sparse in ngrams.batches(texts):
                for language_scores, log_probs in zip(
                    log_scores, broadcast_log_probs.value
                ):
                    ngram_log_probs = log_probs.take(sparse.buckets, mode="clip")
                    language_scores[sparse.rows] += np.add.reduceat(
                        ngram_log_probs, sparse.starts, 1
                    ).sum(axis=0)
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            predictions[has_letters] = log_scores.argmax(axis=0)[has_letters]
            scores[has_letters] = (
                1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)[has_letters]
            )
        labels = pa.array([*languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "lang_score"]
        )

    language_udf = make_text_udf(
        identify_language, "lang_pred string, lang_score double"
    )
    return with_fields(docs, language_udf("text"), ["lang_pred", "lang_score"])
