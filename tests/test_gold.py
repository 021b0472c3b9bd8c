"""Tests for SCD Type 2 vendor history, fact-to-dimension key lookups and star schema audits."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from duebook.controls import layer_audits
from duebook.layers import dimensions, facts
from duebook.plans import jobs
from duebook.policy import OPEN_END
from tests.support import (
    account,
    create_books,
    invoice,
    collect_dict,
    order,
    payment,
    collect_rows,
    vendor,
    write_tables,
)

VENDOR_CHANGE = {"payment_terms": "NET60", "last_update_date": "2026-03-01"}


@pytest.fixture
def books(spark):
    return create_books(
        spark,
        raw_gl_accounts=[account()],
        raw_vendors=[
            *map(vendor, ("V1", "renamed", "backdated", "undated", "gone")),
            vendor("never dated", creation_date=None),
        ],
        raw_vendors_update=[
            vendor("V1", **VENDOR_CHANGE),
            vendor(
                "renamed",
                vendor_name="Other",
                region="APAC",
                last_update_date="2026-03-01",
            ),
            vendor("backdated", category="Consulting"),
            vendor("undated", category="Consulting", last_update_date=None),
            vendor("new", creation_date="2026-05-05"),
        ],
        raw_purchase_orders=[order("O1"), order("too early", po_date="2019-12-31")],
        raw_invoices=[
            invoice("last day", invoice_date="2026-02-28"),
            invoice("first day", invoice_date="2026-03-01"),
            invoice("stranger", vendor_id="nobody", gl_account_id="none"),
        ],
        raw_payments=[
            payment("after change", invoice_id="last day", payment_date="2026-04-01"),
            payment("stray", invoice_id="nothing"),
            payment("to stranger", invoice_id="stranger"),
        ],
    )


def test_surrogate_keys_are_unique_and_deterministic_on_bucket_collision(spark, books):
    ids_df = spark.range(20_000).selectExpr("concat('V', id) AS vendor_id")
    template = books["raw_vendors"].filter("vendor_id = 'V1'").drop("vendor_id").first()
    vendors_df = ids_df.withColumns(
        {name: F.lit(value) for name, value in template.asDict().items()}
    )
    updates_df = vendors_df.withColumns(
        {"category": F.lit("Other"), "last_update_date": F.lit(OPEN_END)}
    )

    initial_df = dimensions.build_initial_vendor_versions(vendors_df)
    repartitioned_df = dimensions.build_initial_vendor_versions(
        vendors_df.repartition(5)
    )
    assert initial_df.filter("vendor_key >= 2 * 1048576").count() > 0
    key_columns = ("vendor_id", "vendor_key")
    assert collect_rows(initial_df, *key_columns) == collect_rows(
        repartitioned_df, *key_columns
    )
    keys_df = dimensions.merge_vendor_extract(initial_df, updates_df).select(
        "vendor_key"
    )
    assert keys_df.dropna().distinct().count() == 40_000


@pytest.mark.parametrize("arrives", [True, False])
def test_invoice_rebind_handles_nulls_duplicates_and_missing_later_extract(
    spark, tmp_path, warehouse, arrives
):
    later_vendors = [
        vendor("late", extract_no=3, category=None),
        vendor(None, extract_no=4),
    ]
    invoices = [
        invoice("bound", po_id=None, status=None),
        invoice("waiting", vendor_id="late"),
        invoice("uncoded", vendor_id="late", gl_account_id="none"),
        invoice("invalid", vendor_id=None),
        invoice(""),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_gl_accounts=[account()],
        raw_vendors=[vendor(), vendor("undated", creation_date=None), vendor(None)] * 2,
        raw_vendors_later=later_vendors * 2 if arrives else [],
        raw_invoices=invoices * 2,
    )
    rekeyed_df = jobs.fact_invoice_rebind(spark, data_dir, warehouse.root)
    assert collect_rows(rekeyed_df, "invoice_id") == (
        [("uncoded",), ("waiting",)] if arrives else []
    )
    initial_problems = {
        "uncoded": "NO_VENDOR_VERSION,NO_ACCOUNT",
        "waiting": "NO_VENDOR_VERSION",
    }
    problems = collect_dict(
        warehouse.read("exceptions", "fact_invoice"), "invoice_id", "problems"
    )
    assert problems == ({"uncoded": "NO_ACCOUNT"} if arrives else initial_problems)
    undated_vendors_df = warehouse.read("exceptions", "vendors_without_creation_date")
    assert collect_rows(undated_vendors_df, "vendor_id") == [("undated",)]


def test_calendar_audit_detects_missing_days(spark):
    calendar_df = dimensions.build_calendar(spark, date(2024, 2, 27), date(2024, 3, 2))
    assert all(
        outcome.passed for outcome in layer_audits.check_calendar_dimension(calendar_df)
    )
    outcomes = layer_audits.check_calendar_dimension(
        calendar_df.filter("date_key != 20240229")
    )
    assert [outcome.check for outcome in outcomes if outcome.blocks] == ["missing_days"]
