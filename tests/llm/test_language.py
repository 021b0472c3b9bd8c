"""Tests for language identification: naive Bayes parity, held-out accuracy and edge cases."""

import math
import random
from collections import Counter
from zlib import crc32

import pytest

from duebook.llm import jobs
from duebook.llm.language import UNDETERMINED, Ngrams, fit_language_model, with_language
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect_dict, collect_rows


def plain_ngrams(text):
    normalized = "".join(
        char if char.isalpha() else " " for char in f"  {text.lower()}  "
    )
    ngrams = (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_ngrams_span_windows_but_not_document_boundaries():
    texts = ["ab", generate_prose(random.Random(0), 3000, "bb"), "", "商 c"]
    ngram_counts = [0] * len(texts)
    for batch in Ngrams().batches(texts):
        ends = [*batch.starts[1:], None]
        for row, start, end in zip(range(len(texts))[batch.rows], batch.starts, ends):
            ngram_counts[row] += (batch.buckets[:, start:end] != 0).sum()
    assert ngram_counts == [plain_ngrams(text).total() for text in texts]


def test_score_matches_unhashed_naive_bayes_posterior(spark):
    examples = {"aa": ["abc abd", "Cab!"], "bb": ["dab dad 7"]}
    counts = {
        lang: sum(map(plain_ngrams, texts), Counter())
        for lang, texts in examples.items()
    }
    vocabulary = set().union(*counts.values())

    def compute_unnormalized_posterior(lang):
        total = counts[lang].total() + 0.5 * len(vocabulary)
        ngrams = [
            ngram for ngram in plain_ngrams("Dab x").elements() if ngram in vocabulary
        ]
        return len(examples[lang]) * math.prod(
            (counts[lang][x] + 0.5) / total for x in ngrams
        )

    rows = [(0, text, lang, None) for lang, texts in examples.items() for text in texts]
    predictions_df = with_language(
        create_documents_df(spark, [(1, "Dab x")]),
        fit_language_model(create_documents_df(spark, rows)),
    )
    posterior = compute_unnormalized_posterior("bb") / (
        compute_unnormalized_posterior("aa") + compute_unnormalized_posterior("bb")
    )
    assert collect_rows(predictions_df, "lang_pred", "lang_score") == [
        ("bb", pytest.approx(posterior))
    ]


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    labels = collect_dict(
        jobs.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
    )
    rows = collect_rows(jobs.language_predictions(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (n, crc32(str(n).encode()) % 4 == 2) for n in labels
    ]
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_edge_case_rows_keep_their_columns_and_get_valid_predictions(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 2000, lang), lang, None)
        for n, lang in enumerate(SYLLABLES)
    ]
    docs_df = create_documents_df(spark, rows + edge_case_documents())
    predictions_df = with_language(docs_df, fit_language_model(docs_df))
    assert collect_rows(predictions_df.drop("lang_pred", "lang_score")) == collect_rows(
        docs_df
    )
    for text, lang, predicted, score in collect_rows(
        predictions_df, "text", "lang", "lang_pred", "lang_score"
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted in ([lang] if lang else SYLLABLES) and 1 / 3 <= score <= 1
        else:
            assert (predicted, score) == (UNDETERMINED, 0)


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [(1, "same", "zz", None), (2, "same", "yy", None)]
    )
    predictions_df = with_language(docs_df, fit_language_model(docs_df))
    assert collect_rows(predictions_df, "lang_pred", "lang_score") == [("yy", 0.5)] * 2


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert with_language(create_documents_df(spark, []), model).collect() == []
    assert (
        with_language(create_documents_df(spark, [(1, "word")]), model)
        .first()
        .lang_pred
        == UNDETERMINED
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(
            create_documents_df(spark, [(n, "a", str(n), None) for n in range(300)])
        )
