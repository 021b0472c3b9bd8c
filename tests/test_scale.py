"""Test query plan properties that matter at cluster scale, using small datasets."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from duebook.catalog import JOBS
from duebook.controls.history import audit_version_ranges
from duebook.layers.books import DOCUMENT_DATE_COLUMNS, Books
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.repeats import split_by_key_frequency
from duebook.reports import duplicates
from duebook.reports.duplicates import DUPLICATE_RULE
from duebook.reports.matching import itemised_orders
from tests.support import create_books, get_final_plan, order, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
HOT_KEY_ROWS = 200_000


def test_reused_table_is_scanned_and_cleaned_once(spark, awkward_dir):
    plan = get_final_plan(JOBS["check_findings_survive"](spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[invoice_id#", plan)) == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(JOBS["ap_aging_buckets"](spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning\(invoice_id.*\n.*partial_min", plan)


def test_narrow_report_sorts_only_rows_with_duplicate_ids(spark, awkward_dir):
    plan = get_final_plan(JOBS["ap_aging_buckets"](spark, awkward_dir))
    unsorted_plan, sorted_input_plan = plan.split("partial_min(struct")
    assert "LeftAnti" in unsorted_plan and "LeftAnti" not in sorted_input_plan
    assert "LeftSemi" in sorted_input_plan


@pytest.mark.parametrize("words, fewest_single", [(1 << 20, 8990), (1, 0)])
def test_duplicate_keys_are_never_marked_unique_even_with_saturated_bitmap(
    spark, words, fewest_single
):
    df = spark.range(10_000).selectExpr(
        "id", "if(id < 1000, nullif(id DIV 2, 0), id) AS key"
    )
    unique_ids, candidate_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_key_frequency(df, ["key"], words)
    )
    assert sorted(unique_ids + candidate_ids) == list(range(10_000))
    assert set(range(1000)) <= set(candidate_ids) and len(unique_ids) >= fewest_single


@pytest.mark.parametrize("name", DOCUMENT_DATE_COLUMNS)
def test_narrow_cleaning_matches_full_cleaning(spark, awkward_dir, name):
    full_df, narrow_df = (
        Books.open(spark, awkward_dir, narrow)[name] for narrow in (False, True)
    )
    assert narrow_df.dtypes == full_df.dtypes
    assert Counter(narrow_df.collect()) == Counter(full_df.collect())


def test_profiling_prunes_unused_columns(spark, awkward_dir):
    plan = get_final_plan(JOBS["profile_raw_variants"](spark, awkward_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert schemas and not any("," in schema for schema in schemas)


def test_invoice_ids_aggregation_is_pruned_when_unused(spark, awkward_dir):
    report_df = JOBS["three_way_match"](spark, awkward_dir)
    assert "collect_list" in get_final_plan(report_df)
    assert "collect_list" not in get_final_plan(report_df.drop("invoice_ids"))


def test_duplicate_pairs_are_not_shuffled_after_join(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_final_plan(JOBS["duplicate_invoice_pairs"](spark, awkward_dir))
    assert "Exchange" not in plan[: re.search(r"Join \[.*host_tile", plan).start()]


def test_skewed_order_invoice_ids_are_complete_and_sorted_across_partitions(spark):
    orders_df = create_books(spark, raw_purchase_orders=[order()]).orders
    invoices_df = spark.range(5000).selectExpr(
        "'O1' AS po_id",
        "CAST(id AS string) AS invoice_id",
        "1.00 AS amount",
        "1.00 AS amount_usd",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (row,) = itemised_orders(orders_df, invoices_df).collect()
    assert row.invoice_ids.split(", ") == sorted(map(str, range(5000)))


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    ids_df = spark.range(0, 60_000, numPartitions=12)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS n")
    lookup_df = (
        spark.range(60_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    lookup_df = lookup_df.repartition("key")
    skew_settings = NO_BROADCAST_SETTINGS | {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined_df):
        return "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("n"), F.max("value"))
        )

    with settings(spark, skew_settings):
        assert uses_skew_join(lookup_join(skewed_df, lookup_df, "key"))
        assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_derived_table_is_broadcast_only_within_size_limits(spark):
    def is_broadcast(row_count, width=0):
        lookup_df = spark.range(row_count).withColumn(
            "note", F.repeat(F.lit("x"), width)
        )
        joined_df = lookup_join(spark.range(10), broadcast_if_small(lookup_df), "id")
        return "Broadcast" in get_final_plan(joined_df)

    with settings(spark, NO_BROADCAST_SETTINGS):
        assert is_broadcast(1000)
        assert not is_broadcast(300_000)
        assert not is_broadcast(1000, width=40_000)


def test_counts_twenty_billion_duplicate_pairs_without_materializing_them(spark):
    duplicates_df = spark.range(HOT_KEY_ROWS).select(
        F.col("id").cast("string").alias("invoice_id"),
        F.lit("V1").alias("vendor_id"),
        F.lit(1).alias("amount"),
        F.lit(1).alias("amount_usd"),
        F.lit(date(2026, 1, 1)).alias("invoice_date"),
    )
    expected_pairs = HOT_KEY_ROWS * (HOT_KEY_ROWS - 1) // 2
    assert DUPLICATE_RULE.pair_counts(duplicates_df).first().pairs == expected_pairs
    assert (
        DUPLICATE_RULE.higher_partner_counts(duplicates_df)
        .agg(F.sum("pairs"))
        .first()[0]
        == expected_pairs
    )
    assert (
        duplicates.group_duplicate_cases(duplicates_df)
        .filter(F.col("cluster_size") == HOT_KEY_ROWS)
        .count()
        == HOT_KEY_ROWS
    )


def test_counts_overlaps_for_skewed_vendor_without_self_join(spark):
    early_date = F.lit(date(2026, 1, 1))
    late_date = F.lit(date(2026, 2, 1))
    is_valid = F.col("id") % 2 == 0
    versions_df = spark.range(HOT_KEY_ROWS).select(
        F.col("id").alias("vendor_key"),
        F.lit("V1").alias("vendor_id"),
        F.when(is_valid, early_date).otherwise(late_date).alias("effective_start_date"),
        F.when(is_valid, late_date).otherwise(early_date).alias("effective_end_date"),
        F.lit(False).alias("is_current"),
    )
    half = HOT_KEY_ROWS // 2
    valid_pairs = half * (half - 1) // 2
    valid_reversed_pairs = half * half
    assert (
        audit_version_ranges(versions_df).first().overlapping_pairs
        == valid_pairs + valid_reversed_pairs
    )
