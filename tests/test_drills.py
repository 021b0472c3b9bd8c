"""Tests that cleaning and the controls report exactly the defects that were injected."""

from collections import Counter
from dataclasses import asdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.controls.recall import compute_duplicate_recall
from duebook.drills.defects import DefectInjector, make_duplicate_invoices
from duebook.drills.jobs import rehearsal_delivery
from duebook.drills.rehearsal import DefectRates, build_synthetic_delivery
from duebook.drills.scoring import score
from duebook.layers.books import Books
from duebook.policy import AS_OF
from tests.support import (
    FX_RATES,
    create_books,
    invoice,
    collect_dict,
    order,
    payment,
    create_raw_df,
    collect_rows,
    vendor,
)


def test_no_defects_are_injected_for_empty_input(spark, empty_dir):
    assert rehearsal_delivery(spark, empty_dir).isEmpty()


def test_synthetic_delivery_keeps_rows_with_edge_case_amounts_and_dates(spark):
    amounts = ["0", "-5.00", "0.01", "9999999999999.99"]
    books = create_books(
        spark,
        raw_vendors=[
            vendor("undated", creation_date=None),
            vendor(creation_date="2036-01-01"),
        ],
        raw_purchase_orders=[
            order(x, po_amount=x, po_date="2036-01-01") for x in amounts
        ],
        raw_invoices=[
            invoice(x, po_id=x, amount=x, due_date="9999-12-31") for x in amounts
        ],
        raw_payments=[payment(x, invoice_id=x, amount_paid=x) for x in amounts],
    )
    defect_rates = DefectRates(
        **dict.fromkeys(asdict(DefectRates()), 1.0) | {"non_po_purchases": 0}
    )
    extracts, _, _ = build_synthetic_delivery(books, AS_OF, shares=defect_rates)
    synthetic_books = Books.from_extracts(
        extracts, create_raw_df(spark, "fx_rates", FX_RATES)
    )

    billed_df = synthetic_books.invoices.groupBy("po_id").agg(
        F.sum("amount").alias("billed")
    )
    assert collect_dict(billed_df, "po_id", "billed") == {
        x: Decimal(x) for x in amounts
    }
    assert synthetic_books.invoices.count() >= 2 * len(amounts)
    assert (
        synthetic_books.orders.count()
        == synthetic_books.payments.count()
        == len(amounts)
    )
    assert collect_rows(synthetic_books["raw_vendors_update"], "vendor_id") == [
        ("V1",),
        ("undated",),
    ]


def test_split_invoices_preserves_totals_and_is_deterministic_per_seed(
    spark, small_sample_dir
):
    invoices_df = Books.open(spark, small_sample_dir).invoices

    def split_invoices(seed, df):
        return collect_rows(
            DefectInjector(seed).split_invoices(df, share=0.5), "invoice_id", "amount"
        )

    parts = split_invoices(1, invoices_df)
    totals = Counter()
    for part_id, amount in parts:
        totals[part_id.partition("-S")[0]] += amount
    assert dict(totals) == collect_dict(invoices_df, "invoice_id", "amount") and len(
        parts
    ) > len(totals)
    assert (
        split_invoices(1, invoices_df.repartition(5))
        == parts
        != split_invoices(2, invoices_df)
    )


def test_duplicate_recall_distinguishes_original_invoice_from_other_matches(spark):
    rows = [
        invoice("I1", invoice_date="2026-01-03"),
        invoice("I2", invoice_date="2026-01-04"),
    ]
    invoices_df = create_books(spark, raw_invoices=rows).invoices
    duplicates_df = make_duplicate_invoices(
        invoices_df, F.lower("invoice_id"), F.dayofmonth("invoice_date")
    )
    assert collect_rows(compute_duplicate_recall(invoices_df, duplicates_df)) == [
        (3, 1, 1, 1),
        (4, 1, 0, 0),
    ]
