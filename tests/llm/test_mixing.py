"""Tests that source mixing targets match iterative redistribution and that samples meet them."""

import random
from collections import defaultdict
from itertools import cycle

import pytest

from duebook.llm import jobs
from duebook.llm.mixing import (
    assign_cyclic_weights,
    compute_mix,
    explode_copies,
    with_size_and_quality,
)
from tests.llm.support import (
    MULTI_TASK_SETTINGS,
    create_documents_df,
    edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_rows, settings

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long, quality_weight double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            x: 3 * sizes[x]
            for x in uncapped
            if budget_per_weight * weights[x] > 3 * sizes[x]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        epochs = int(target // sizes[source]) if sizes[source] else 0
        size_by_doc_id = defaultdict(int)
        for row in by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert epochs <= row.copies <= min(epochs + 1, 3)
            size_by_doc_id[row.doc_id] += row.size
        sampled_size = sum(row.copies * row.size for row in by_source[source])
        assert abs(sampled_size - target) <= max(size_by_doc_id.values()) / 2


def test_corpus_mix_meets_targets(spark, sample_dir):
    rows = jobs.source_mix(spark, sample_dir).collect()
    assert_meets_targets(rows)
    assert all(row.taken == row.copies * row.size for row in rows)


def test_mix_with_edge_cases_and_capped_sources_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["Z", "é", "\uffff", "😀", "", None]
    rows = [
        (n, generate_prose(rng, rng.randint(1, 60)), None, rng.choice(sources))
        for n in range(500)
    ]
    docs_df = create_documents_df(
        spark, [*rows, *edge_case_documents(), (500, None, None, "wordless")]
    )

    def mix_sources(df):
        return compute_mix(
            with_size_and_quality(df), assign_cyclic_weights(df, (5, 2, 1))
        )

    mixed_df = mix_sources(docs_df)
    actual = mixed_df.collect()
    assert (
        mixed_df.columns[: len(docs_df.columns)] == docs_df.columns
        and len(actual) == docs_df.count()
    )
    assert all(row.size == len((row.text or "").encode().split()) for row in actual)
    assert {row.copies for row in actual} == {0, 1, 2, 3}
    assert_meets_targets(actual)
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)
    with settings(spark, MULTI_TASK_SETTINGS):
        assert collect_rows(mix_sources(docs_df.repartition(5))) == collect_rows(
            mixed_df
        )


def test_sampling_probability_follows_quality_weight(spark):
    rows = [(n, "web", 1, 0.75 if n % 2 else 0.25) for n in range(20_000)]
    edge_cases = [
        (-1, "web", None, None),
        (-2, "web", -5, float("nan")),
        (-3, "unweighted", 9, 1.0),
    ]
    weights_df = create_df(
        spark, [("web", 1.0), ("absent", 9.0), ("unweighted", None)], WEIGHTS_SCHEMA
    )
    mixed_df = compute_mix(
        create_df(spark, rows + edge_cases, SIZED_DOCS_SCHEMA), weights_df, budget=1000
    )
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            mixed_df.filter("copies > 0 AND size > 0"), "doc_id"
        )
    ]
    assert len(sampled_ids) == 1000 and min(sampled_ids) >= 0
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(745, abs=45)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        compute_mix(
            with_size_and_quality(docs_df), assign_cyclic_weights(docs_df, (1,))
        ).collect()
        == []
    )
