"""Tests for embedding search and deduplication against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from duebook.llm import jobs
from duebook.llm.dimension_scan import DimensionScan
from duebook.llm.embedding_dedup import PivotOptions, with_embedding_groups
from duebook.llm.neighbours import SearchOptions, nearest_neighbours
from tests.llm.support import (
    MULTI_TASK_SETTINGS,
    reference_components,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, settings

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, []),
    (-3, [0.0, -0.0]),
    (-4, [1.0, None]),
    (-5, [1.0, float("nan")]),
    (-6, [float("-inf"), 1.0]),
    (-7, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_recall(neighbours_df, vectors, query_ids, k):
    """Validate the result's ranks, scores and ordering, then return recall@k."""
    by_query = defaultdict(list)
    for query_id, *rest in collect_rows(neighbours_df):
        by_query[query_id].append(rest)
    assert list(by_query) == list(query_ids)
    hits = 0
    for query_id, rows in by_query.items():
        ranks, ids, scores = map(list, zip(*rows))
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert ranks == list(range(1, k + 1)) and scores == pytest.approx(
            exact_scores[ids], rel=1e-12
        )
        assert ids == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / (k * len(by_query))


def test_dimension_scan_prunes_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(0)
    scan = DimensionScan()
    rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    query = normalize(rng.normal(size=(1, 64)))
    candidates = np.concatenate(
        [make_vectors_at_cosine(rng, query.repeat(1000, 0), x) for x in (0.91, 0.0)]
    )
    query_blocks, candidate_blocks = (
        scan.rotate(None, vectors, rotation).blocks for vectors in (query, candidates)
    )
    _, retained = scan.survivors(
        query_blocks, candidate_blocks, np.full((1, 2000), 2 - 2 * 0.9)
    )
    assert len(retained) > 985 and retained.max() < 1000
    # The later blocks contribute zero distance, so only the first check can prune a candidate.
    same_tail_blocks = [
        candidate_blocks[0],
        *(block.repeat(2000, 0) for block in query_blocks[1:]),
    ]
    assert (
        scan.survivors(query_blocks, same_tail_blocks, np.full((1, 2000), 0.2))[1]
        >= 1000
    ).sum() < 10


def test_corpus_search_reaches_90_percent_recall(spark, sample_dir):
    rows = collect_rows(
        jobs.read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    neighbours_df = jobs.embedding_neighbours(spark, sample_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_sharded_search_handles_unequal_norms_and_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 40))[rng.integers(12, size=3000)] + rng.normal(
        size=(3000, 40)
    )
    vectors *= rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    options = SearchOptions(
        sample_rows=1000, sample_queries=100, shard_rows=400, block_rows=100
    )
    with settings(spark, MULTI_TASK_SETTINGS):
        neighbours_df = nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 10, options
        )
        assert compute_recall(neighbours_df, vectors, range(0, 3000, 10), 10) >= 0.9


def test_multi_pass_search_matches_single_pass(spark):
    df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist())
    )
    single_pass, multi_pass = (
        collect_rows(
            nearest_neighbours(df, df, 5, SearchOptions(block_rows=block_rows))
        )
        for block_rows in (300, 100)
    )
    assert len(single_pass) == 1500 and multi_pass == single_pass


def test_search_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0, -1.0]), (1, [-(2.0**127), 0.0])]
    df = create_embeddings_df(
        spark, [*rows, rows[1], (2, [9.0, 9.0]), *INVALID_EMBEDDINGS]
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id <= 0"), 20)
    assert collect_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -(2.0**127)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_yield_no_neighbours_or_links(spark, rows):
    df = create_embeddings_df(spark, rows)
    assert nearest_neighbours(df, df, 3).collect() == []
    assert collect_rows(with_embedding_groups(df), "n_links", "kept") == [
        (0, True)
    ] * len(rows)


def test_links_are_found_just_above_the_threshold_and_never_below(spark):
    rng = np.random.default_rng(2)
    seeds = normalize(rng.normal(size=(600, 64)))
    dense_cluster = make_vectors_at_cosine(rng, seeds[:1].repeat(400, 0), 0.995)
    near_threshold = [
        make_vectors_at_cosine(rng, seeds[100:400], 0.901),
        make_vectors_at_cosine(rng, seeds[400:], 0.899),
    ]
    vectors = np.concatenate([seeds, *near_threshold, dense_cluster]) * rng.lognormal(
        size=(1500, 1)
    )
    vectors = np.concatenate([vectors, vectors[-1:].repeat(300, 0)])
    vectors = vectors.astype(np.float32).astype(float)
    is_similar = normalize(vectors) @ normalize(vectors).T >= 0.9
    expected_components = reference_components(
        range(1800), zip(*np.nonzero(np.triu(is_similar, 1)))
    )

    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    with settings(spark, MULTI_TASK_SETTINGS):
        grouped_df = with_embedding_groups(df, 0.9, PivotOptions(chunk_rows=150))
        _, link_counts, component_ids = np.array(
            collect_rows(grouped_df, "vec_id", "n_links", "component_id")
        ).T
    exact_counts = is_similar.sum(axis=1) - 1
    assert (link_counts <= exact_counts).all() and (
        link_counts[1100:] == exact_counts[1100:]
    ).all()
    assert link_counts[100:400].sum() >= 0.95 * 300
    assert all(
        root == (expected_components[n] if link_counts[n] else n)
        for n, root in enumerate(component_ids)
    )


def test_multi_pass_grouping_matches_single_pass(spark):
    df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(300, 6)).tolist())
    )
    single_pass, multi_pass = (
        collect_rows(
            with_embedding_groups(df, 0.9, options), "vec_id", "n_links", "component_id"
        )
        for options in (PivotOptions(waves=1), PivotOptions(waves=3, chunk_rows=30))
    )
    assert any(n_links for _, n_links, _ in single_pass) and multi_pass == single_pass


def test_invalid_embeddings_are_kept_without_links(spark):
    df = create_embeddings_df(
        spark,
        [*INVALID_EMBEDDINGS, (1, [1.0, 0.0]), *[(2, [3.0, 0.1])] * 2, (3, [0.0, 1.0])],
    )
    grouped_df = with_embedding_groups(df)
    assert grouped_df.columns == [*df.columns, "n_links", "component_id", "kept"]
    assert collect_rows(grouped_df, "vec_id", "n_links", "component_id", "kept") == [
        *[(vec_id, 0, vec_id, True) for vec_id in [None, *range(-7, 0)]],
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
        (3, 0, 3, True),
    ]
