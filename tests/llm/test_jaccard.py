"""Tests that the Jaccard similarity join produces the same groups as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from duebook.llm import frames, heavy_light, jobs
from duebook.llm.heavy_light import choose_size_boundary
from duebook.llm.jaccard import JoinOptions, find_near_duplicate_groups
from duebook.llm.shingles import Similarity
from tests.llm.support import (
    reference_components,
    create_documents_df,
    edge_case_documents,
    words,
)
from tests.support import assert_same_rows, create_df


def brute_force_groups(rows, width, threshold):
    shingle_sets = []
    for doc_id, text, *_ in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append(
            (doc_id, {b" ".join(tokens[i : i + width]) for i in starts})
        )
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets_with_id, 2)
        if (overlap := len(left & right))
        and denominator * overlap >= numerator * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_components([doc_id for doc_id, _ in sets_with_id], edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def make_corpus():
    """Generate variable-length edit chains, near misses, duplicates and texts sharing a passage."""
    rng = random.Random(1)

    def apply_random_edits(text, num_edits):
        text = list(text)
        for _ in range(num_edits):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
        return text

    texts = []
    for size in [*range(1, 50), *range(50, 400, 15)]:
        texts.append(words(rng, size))
        for _ in range(rng.choice([1, 3, 11])):
            texts.append(apply_random_edits(texts[-1], 1 + size // 50))
    base_text = words(rng, 110)
    shared_passage = words(rng, 60)
    texts += [apply_random_edits(base_text, rng.randint(2, 9)) for _ in range(250)]
    texts += [shared_passage + words(rng, rng.randint(0, 40)) for _ in range(60)]
    texts += [[word.upper() for word in texts[200]]] * 40
    # Add pairs exactly at the threshold: 17 of 20 shingles shared at width 4, 16 of 20 at width 5.
    for size in (23, 24):
        full_text = words(rng, size)
        texts += [full_text, full_text[:20]]
    rng.shuffle(texts)
    return [(n, rng.choice(" \n\t").join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (4, 0.85, JoinOptions(counters=1 << 16, chunk_shingles=3000)),
        (5, 0.8, JoinOptions(counters=1, boundary=0)),
        (4, 0.85, JoinOptions(boundary=108)),
    ],
)
def test_groups_match_brute_force_across_join_options(spark, width, threshold, options):
    rows = make_corpus() + edge_case_documents()
    rows += [(-9, rows[-1][1]), (-10, rows[-2][1]), (-11, f"{rows[-8][1]} more")]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), Similarity(width, threshold), options
    )
    assert_same_rows(groups_df.collect(), brute_force_groups(rows, width, threshold))


def test_corpus_groups_match_brute_force(spark, small_sample_dir):
    rows = jobs.read_corpus_table(spark, small_sample_dir, "documents").collect()
    groups_df = jobs.text_duplicates(spark, small_sample_dir)
    assert_same_rows(groups_df.collect(), brute_force_groups(rows, 4, 0.85))


def test_size_boundary_balances_subset_enumeration_and_scan_cost(spark):
    rows = [
        (10, [1, 2, 3], 20),
        (20, list(range(6)), 12),
        (40, [1, 2], 16),
        (80, [0] * 20, 100),
    ]
    candidates_df = create_df(
        spark, rows, "size long, tokens array<long>, scan_cost long"
    )
    assert choose_size_boundary(candidates_df) == 41
    assert choose_size_boundary(candidates_df.filter("size > 50")) == 0


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError):
        Similarity(threshold=0.5)


def test_shared_prefix_tokens_are_computed_in_multiple_passes(spark, monkeypatch):
    pass_dfs, materialize = [], frames.settled
    monkeypatch.setattr(
        frames, "settled", lambda df: pass_dfs.append(materialize(df)) or pass_dfs[-1]
    )
    sets_df = spark.range(2).selectExpr(
        "id", "200L AS size", "sequence(id, id + 39) AS prefix"
    )
    candidates_df = heavy_light._filter_candidate_sets(sets_df, Similarity())
    shared_tokens = list(range(1, 40))
    assert sorted(candidates_df.collect()) == [
        (0, 200, shared_tokens, 199, 78),
        (1, 200, shared_tokens, 200, 78),
    ]
    tokens_per_pass = [pass_df.first().tokens for pass_df in pass_dfs]
    assert (
        sorted(token for tokens in tokens_per_pass for token in tokens) == shared_tokens
    )
    assert max(map(len, tokens_per_pass)) < len(shared_tokens) / 2
