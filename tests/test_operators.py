"""Test the generic operators against brute-force results on skewed data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duebook.operators.components import connected_components
from duebook.operators.history import END, START
from duebook.operators.intervals import EffectiveDateRanges
from duebook.operators.proximity import ProximityRule
from duebook.operators.running import with_running_totals, with_group_total, with_rank
from duebook.operators.sets import mismatched_row_count, compare_row_counts
from duebook.operators.subtotals import with_subtotals, with_total_row
from duebook.policy import OPEN_END
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dict,
    collect_rows,
    settings,
)

FIRST_DAY = date(2026, 1, 1)


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Split small inputs across partitions and Arrow batches to exercise boundary handling."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    groups = [None, "a", "hot", "hot", "hot", "z"]
    rows = [
        (rng.choice(groups), step, rng.choice([None, -5, 0, 3, 8]))
        for step in range(400)
    ]
    expected, counts, sums = [], Counter(), Counter()
    for group, step, value in sorted(rows, key=lambda row: -row[1]):
        counts[group] += 1
        sums[group] += value or 0
        expected.append((group, step, value, counts[group], sums[group]))

    df = create_df(spark, rows, "name string, step int, value int")
    totals = {"place": F.lit(1), "so_far": "value"}
    assert_same_rows(
        with_running_totals(df, [F.desc("step")], totals, ["name"]).collect(), expected
    )


def test_rank_is_global_and_uses_code_point_order(spark):
    names = ["😀", "ﬁ", "é", "a", "Z", *map(str, range(100))]
    ranked_df = with_rank(
        create_df(spark, [(name,) for name in names], "name string"), "n", ["name"]
    )
    assert collect_dict(ranked_df, "n", "name") == dict(
        enumerate(sorted(names), start=1)
    )


def test_group_totals_are_added_to_every_row(spark):
    df = create_df(spark, [("a", 1), ("a", 2), ("b", 5)], "name string, value int")
    totals_df = with_group_total(
        with_group_total(df, "own", "value", ["name"]), "whole", "value"
    )
    assert collect_rows(totals_df) == [("a", 1, 3, 8), ("a", 2, 3, 8), ("b", 5, 5, 8)]


class TestProximity:
    rule = ProximityRule(keys=("key",), day="day", row_id="id", days=3, rows_per_tile=4)

    @pytest.fixture
    def rows(self):
        rng = random.Random(2)
        key_offsets = [("hot", rng.choice([0, 0, 0, 3, 4, 7, 11])) for _ in range(60)]
        key_offsets += [(f"k{rng.randrange(12)}", rng.randrange(40)) for _ in range(90)]
        ids = rng.sample(range(1000), len(key_offsets))
        return [
            (row_id, key, FIRST_DAY + timedelta(offset), rng.randrange(50))
            for row_id, (key, offset) in zip(ids, key_offsets)
        ]

    @pytest.fixture
    def pairs(self, rows):
        return [
            (a[0], b[0])
            for a, b in itertools.combinations(sorted(rows), 2)
            if a[1] == b[1] and abs((a[2] - b[2]).days) <= 3
        ]

    @pytest.fixture
    def frame(self, spark, rows):
        return create_df(spark, rows, "id int, key string, day date, value int")

    def test_each_pair_is_found_once_across_tiles(self, frame, pairs):
        assert collect_rows(self.rule.pairs(frame), "lower.id", "higher.id") == pairs

    def test_involving_filter_matches_either_side_of_pair(self, frame, pairs):
        pairs_df = self.rule.pairs(frame, involving=F.col("id").between(300, 500))
        expected = [
            pair for pair in pairs if any(300 <= row_id <= 500 for row_id in pair)
        ]
        assert collect_rows(pairs_df, "lower.id", "higher.id") == expected

    def test_pair_counts_match_brute_force(self, frame, pairs):
        assert self.rule.pair_counts(frame).agg(F.sum("pairs")).first()[0] == len(pairs)
        counts_by_lower_id = collect_dict(
            self.rule.higher_partner_counts(frame), "id", "pairs"
        )
        assert counts_by_lower_id == Counter(lower for lower, _ in pairs)

    def test_counts_and_filters_by_matches_in_another_table(self, frame, rows, pairs):
        left_df = frame.filter("id < 500")
        right_df = frame.filter("id >= 500")
        expected_counts = Counter(
            lower for lower, higher in pairs if lower < 500 <= higher
        )
        counts = collect_dict(
            self.rule.with_partner_count(left_df, among=right_df), "id", "partners"
        )
        assert counts == {
            row[0]: expected_counts[row[0]] for row in rows if row[0] < 500
        }
        assert collect_rows(
            self.rule.within_reach(left_df, of=right_df), "id"
        ) == sorted(zip(expected_counts))

    def test_flags_rows_paired_with_lower_id(self, frame, rows, pairs):
        flags = collect_dict(
            self.rule.with_lower_partner_flag(frame), "id", "has_lower_partner"
        )
        higher_ids = {higher for _, higher in pairs}
        assert flags == {row[0]: row[0] in higher_ids for row in rows}

    def test_clusters_match_connected_components(self, frame, rows, pairs):
        members_by_root = defaultdict(list)
        roots = brute_force_roots(pairs)
        for row_id, _, day, value in rows:
            if row_id in roots:
                members_by_root[roots[row_id]].append((day, row_id, value))
        expected = [
            (
                row_id,
                cluster[0][1],
                len(cluster),
                sum(value for *_, value in cluster[1:]),
            )
            for cluster in map(sorted, members_by_root.values())
            for _, row_id, _ in cluster
        ]
        clusters_df = self.rule.clusters(frame, "value").drop("key", "day", "value")
        assert_same_rows(clusters_df.collect(), expected)


def brute_force_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    rng = random.Random(3)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(10_000), 330)]
    edges = list(itertools.pairwise(nodes[:200]))
    edges += [(nodes[200], leaf) for leaf in nodes[201:320]]
    edges += [
        *itertools.pairwise(nodes[320:]),
        (nodes[-1], nodes[320]),
        ("self", "self"),
    ]
    components_df = connected_components(
        create_df(spark, edges * 2, "a string, b string")
    )
    expected = {
        node: root for node, root in brute_force_roots(edges).items() if node != root
    }
    assert collect_dict(components_df, "node", "root") == expected


class TestRanges:
    @pytest.fixture
    def by_key(self):
        rng = random.Random(4)
        days = [
            date(1, 1, 1),
            OPEN_END,
            *[FIRST_DAY + timedelta(offset) for offset in range(20)],
        ]
        ranges = defaultdict(list)
        for range_id in range(-20, 220):
            key = rng.choice(["hot", f"k{rng.randrange(40)}"])
            ranges[key].append((rng.choice(days), range_id, rng.choice(days)))
        return {key: sorted(rows) for key, rows in ranges.items()}

    @pytest.fixture
    def ranges(self, spark, by_key):
        rows = [(key, *row) for key, rows in by_key.items() for row in rows]
        schema = f"key string, {START} date, id bigint, {END} date"
        return EffectiveDateRanges(create_df(spark, rows, schema), "key", "id")

    def test_overlaps_include_reversed_ranges(self, ranges, by_key):
        overlap_counts = collect_dict(
            ranges.overlapping_pairs(), "key", "overlapping_pairs"
        )
        for key, rows in by_key.items():
            pairs = itertools.combinations(rows, 2)
            assert overlap_counts.get(key, 0) == sum(
                a[0] <= b[2] and b[0] <= a[2] for a, b in pairs
            )

    def test_contiguity_check_orders_by_start_date_then_id(self, ranges, by_key):
        assert collect_dict(ranges.broken_links(), "key", "broken_links") == {
            key: sum((b[0] - a[2]).days != 1 for a, b in itertools.pairwise(rows))
            for key, rows in by_key.items()
        }

    def test_cover_returns_containing_range_and_as_of_match(
        self, spark, ranges, by_key
    ):
        days = [FIRST_DAY + timedelta(offset) for offset in (-1, 0, 7, 19, 20)]
        lookups = list(itertools.product([*by_key, "absent"], days))
        expected = []
        for key, day in lookups:
            started_ranges = [row for row in by_key.get(key, []) if row[0] <= day]
            covering_ids = [
                range_id for _, range_id, end in started_ranges if day <= end
            ]
            match_id = covering_ids[0] if len(covering_ids) == 1 else None
            expected.append(
                (
                    key,
                    day,
                    len(covering_ids),
                    match_id,
                    started_ranges[-1][1] if started_ranges else None,
                )
            )
        coverage_df = ranges.cover(
            create_df(spark, lookups * 2, "key string, seen date"), "seen"
        )
        assert_same_rows(coverage_df.collect(), expected)


def test_table_comparison_handles_duplicates_and_nulls(spark):
    actual_df = create_df(spark, [("a",), ("a",), ("a",), (None,)], "value string")
    expected_df = create_df(spark, [("a",), (None,), ("b",)], "value string")
    assert (
        compare_row_counts(actual_df, expected_df)
        .agg(mismatched_row_count())
        .first()[0]
        == 3
    )


def test_empty_input_produces_total_row(spark):
    empty_df = create_df(spark, [], "name string, value bigint")
    assert collect_rows(with_subtotals(empty_df, ["name"])) == [("All", None)]
    assert collect_rows(with_total_row(empty_df, ["name"])) == [(True, "Total", None)]


def test_group_named_total_is_distinct_from_grand_total(spark):
    df = create_df(spark, [("Total", 1), ("Lab", 2)], "name string, value bigint")
    expected = [(False, "Lab", 2), (False, "Total", 1), (True, "Total", 3)]
    assert collect_rows(with_total_row(df, ["name"])) == expected
