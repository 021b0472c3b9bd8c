"""Tests for the broadcast, shuffle and checkpoint behaviour of jobs, using small datasets."""

import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from duebook.catalog import JOBS
from duebook.drills.scoring import detect_findings
from duebook.layers import silver
from duebook.reports.duplicates import DUPLICATE_RULE
from duebook.reports.matching import itemised_orders
from duebook.sources import csv_files
from duebook.sources.csv_files import read_csv
from duebook.sources.store import StoredTable
from duebook.sources.tables import read_extracts, read_table
from tests.support import (
    account,
    create_books,
    get_final_plan,
    invoice,
    order,
    settings,
    vendor,
    write_tables,
)

# Simulate large tables: with a 1-byte threshold, Spark does not broadcast automatically.
MIN_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def test_duplicate_key_check_broadcasts_only_bitmaps(spark, tmp_path):
    rows = [invoice("I1"), invoice("I1"), invoice("I2"), invoice(" I2"), invoice("I3")]
    data_dir = write_tables(tmp_path, raw_invoices=[*rows, invoice(" "), invoice(" ")])
    duplicates_df = JOBS["check_duplicate_keys"](spark, data_dir)
    broadcasts = re.findall(r"BroadcastExchange .*", get_final_plan(duplicates_df))
    assert broadcasts and not any("string" in exchange for exchange in broadcasts)
    assert sorted(duplicates_df.collect()) == [
        ("raw_invoices", "I1", 2, 1, "DOUBLE_LOAD"),
        ("raw_invoices", "I2", 2, 2, "CONFLICT"),
    ]


@pytest.mark.parametrize("arrivals, is_broadcast", [(100, True), (40_000, False)])
def test_duplicate_candidate_lookup_broadcasts_only_small_batches(
    spark, arrivals, is_broadcast
):
    def create_invoices(count, day_offset):
        date_expr = f"date_add(DATE '2026-01-01', int({day_offset})) AS invoice_date"
        return spark.range(count).selectExpr(
            "id AS vendor_id", "id AS amount", date_expr
        )

    candidates_df = DUPLICATE_RULE.within_reach(
        create_invoices(100, "id % 10"), of=create_invoices(arrivals, 0)
    )
    assert ("Broadcast" in get_final_plan(candidates_df)) == is_broadcast
    assert sorted(row.vendor_id for row in candidates_df.collect()) == [
        vendor_id for vendor_id in range(100) if vendor_id % 10 <= 3
    ]


@pytest.fixture
def written(monkeypatch, warehouse):
    """Capture the DataFrames used to overwrite warehouse tables, keyed by "<area>/<name>"."""
    captured_dfs = {}
    original_replace = StoredTable.replace

    def capture_replace(table, rows, *args, **kwargs):
        captured_dfs[table.path.removeprefix(f"{warehouse.root}/")] = rows
        return original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", capture_replace)
    return captured_dfs


def sorts_only_duplicate_ids(df, id_column):
    """Check that the duplicate-ID bitmap filters rows before the per-ID min aggregation."""
    subplans = re.split(rf"partial_min\(struct.*raw_{id_column}", get_final_plan(df))[
        1:
    ]
    return subplans and all(
        "LeftSemi" in subplan.split("Scan")[0] for subplan in subplans
    )


def test_csv_checkpoint_omits_file_path_but_output_keeps_source_location(
    spark, tmp_path
):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(f"id\n{name}2\n{name}3\n")
    df = read_csv(spark, str(tmp_path), "id string")
    (checkpoint_columns,) = re.findall(
        r"Scan ExistingRDD\[(.*text#.*)\]", get_final_plan(df)
    )
    assert "file#" not in checkpoint_columns
    locations = sorted(
        (value, file.split("/")[-1], line) for value, file, line in df.collect()
    )
    assert locations == [
        (f"{name}{line}", f"{name}.csv", line) for name in "ab" for line in (2, 3)
    ]


def test_order_totals_and_invoice_ids_use_single_scan(spark):
    books = create_books(
        spark, raw_purchase_orders=[order()], raw_invoices=[invoice(), invoice("I2")]
    )
    itemised_df = itemised_orders(books.orders, books.invoices)
    assert (
        len(re.findall(r"Scan ExistingRDD\[.*slice#", get_final_plan(itemised_df))) == 1
    )
    (row,) = itemised_df.collect()
    assert (row.invoice_count, row.total_invoiced, row.invoice_ids) == (
        2,
        200,
        "I1, I2",
    )


def test_report_export_sorts_only_duplicate_ids(spark, awkward_dir, warehouse, written):
    JOBS["export_reports_csv"](spark, awkward_dir, warehouse.root)
    assert sorts_only_duplicate_ids(written["gold/fact_invoice"], "invoice_id")


def test_gold_export_sorts_only_duplicate_ids(spark, awkward_dir, warehouse, written):
    JOBS["export_gold_csv"](spark, awkward_dir, warehouse.root)
    assert sorts_only_duplicate_ids(written["gold/fact_invoice"], "invoice_id")


def test_duplicate_pairing_uses_window_for_small_groups_and_tiles_for_skewed_keys(
    spark,
):
    invoices_df = spark.range(300).selectExpr(
        "string(id % 280) AS invoice_id",
        "if(id < 100, -1, nullif(id % 40, 0)) AS vendor_id",
        "1 AS amount",
        "date_add(DATE '2026-01-01', int(id % 11)) AS invoice_date",
    )
    invoices_df = invoices_df.union(invoices_df.filter("vendor_id = 1"))
    expected = [
        tuple(sorted([left, right]))
        for left, right in combinations(invoices_df.dropna().collect(), 2)
        if left.vendor_id == right.vendor_id
        and left.invoice_id != right.invoice_id
        and abs((left.invoice_date - right.invoice_date).days) <= 3
    ]
    pairs_df = replace(DUPLICATE_RULE, rows_per_tile=12).pairs(invoices_df)
    plan = get_final_plan(pairs_df)
    assert "host_tile" in plan and "Generate explode(_nearby" in plan
    assert Counter(map(tuple, pairs_df.collect())) == Counter(expected)


def test_detect_findings_sorts_only_duplicate_ids(spark, awkward_dir):
    extracts = read_extracts(spark, awkward_dir)
    findings_df = detect_findings(extracts, read_table(spark, awkward_dir, "fx_rates"))
    assert sorts_only_duplicate_ids(
        findings_df.filter(F.col("finding") == "LATE_PAYMENT"), "payment_id"
    )


def test_quarantine_finds_duplicate_ids_without_shuffling_extract(spark, tmp_path):
    rows = [invoice(invoice_id) for invoice_id in ("I1", "I2", "I2", "I3")]
    rows += [invoice("I3", amount="200.00"), invoice("I4", amount="n/a")]
    data_dir = write_tables(tmp_path, raw_invoices=rows)
    raw_df, rates_df = (
        read_table(spark, data_dir, name) for name in ("raw_invoices", "fx_rates")
    )
    with settings(spark, MIN_BROADCAST_SETTINGS):
        removed_df = silver.get_removed_rows(
            raw_df, silver.INVOICES, F.broadcast(rates_df)
        )
        post_scan_plan = (
            get_final_plan(removed_df)
            .split("FileScan")[0]
            .split("partial_count(1)")[-1]
        )
    assert "Exchange" not in post_scan_plan
    assert sorted(row[:3] for row in removed_df.collect()) == [
        ("I2", "EXACT_REPEAT", 2),
        ("I3", "EXACT_REPEAT", 1),
        ("I3", "ID_CONFLICT", 1),
        ("I4", "BAD_AMOUNT", 1),
    ]


def test_vendor_merge_reads_only_its_cleaned_extract_partition(
    spark, tmp_path, warehouse, written
):
    later_vendors = [vendor("V2", extract_no=3), vendor("V3", extract_no=4)]
    data_dir = write_tables(
        tmp_path / "in", raw_vendors=[vendor()], raw_vendors_later=later_vendors
    )
    JOBS["dim_vendor_extract_replay"](spark, data_dir, warehouse.root)
    for name in ("vendors_without_creation_date", "refused_vendor_changes_update"):
        assert not any(
            data_dir in file for file in written[f"exceptions/{name}"].inputFiles()
        )
    plan = written["gold/dim_vendor"]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*extract_no#\d+ = 4", plan)


def test_csv_line_numbering_avoids_join_and_unquoted_lines_skip_regex(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,a\n")
    with patch.object(
        csv_files, "broadcast_if_small", wraps=csv_files.broadcast_if_small
    ) as spy:
        plan = get_final_plan(read_csv(spark, str(tmp_path), "id string, name string"))
    splits_plan = get_final_plan(spy.call_args.args[0])
    assert "Join" not in splits_plan and (
        splits_plan.count("Exchange"),
        splits_plan.count("Sort ["),
    ) == (2, 1)
    assert re.search(r"WHEN NOT Contains\(.* THEN \(size\(split\(.* ELSE RLIKE", plan)
