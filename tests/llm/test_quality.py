"""Tests for the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import jobs
from duebook.llm.quality import (
    QualityModel,
    fit_quality_model,
    compute_statistics,
    compute_moments,
    text_statistics,
)
from tests.llm.support import (
    create_documents_df,
    generate_noisy_text,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_dict, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def scores(spark, rows, labels):
    features_df = create_documents_df(spark, rows).withColumn(
        "statistics", text_statistics("text")
    )
    model = fit_quality_model(
        features_df, with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )
    return [
        score for (score,) in features_df.select(model.score("statistics")).collect()
    ]


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(1, 2, (40, 3)),
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)),
    ]
    features = np.concatenate(class_samples)
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.4 * class_covs[0] + 0.6 * class_covs[1]
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.9 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.1 * np.diag(
            features.var(axis=0)
        )
        centred = features - samples.mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    model = QualityModel.from_moments(
        np.array([compute_moments(samples) for samples in class_samples]), 0.3, 0.1
    )
    assert model.probabilities(features) == pytest.approx(
        densities[1] / sum(densities), abs=1e-5
    )


def test_held_out_accuracy_is_at_least_95_percent(spark, sample_dir):
    labels = collect_dict(
        jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    rows = collect_rows(jobs.quality_scores(spark, sample_dir))
    assert len(rows) == jobs.read_corpus_table(spark, sample_dir, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_distributed_fit_matches_local_fit_on_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 12) if doc_id % 3 else generate_noisy_text(rng, 80)
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + [(0, 1)]
    ignored_labels = [(1, 1), (None, 0), (-1, None), (-2, 7), (999, 0)]
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(texts)
    ] + edge_case_documents()

    features = compute_statistics(pa.array([row[1] for row in rows]))
    moments = [
        compute_moments(features[[n for n, quality in labels if quality == label]])
        for label in (0, 1)
    ]
    expected = QualityModel.from_moments(np.array(moments), 0.5, 0.02).probabilities(
        features
    )
    actual = scores(spark, rows, labels + ignored_labels)
    assert actual == pytest.approx(expected, abs=1e-6)
    assert actual[90] == actual[91]


@pytest.mark.parametrize(("labels", "expected"), [([], 1 / 2), ([(-4, 1)], 2 / 3)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    assert scores(spark, edge_case_documents()[:4], labels) == pytest.approx(
        [expected] * 4
    )


def test_empty_input_returns_no_scores(spark):
    assert scores(spark, [], []) == []
