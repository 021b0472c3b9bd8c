"""Test job output against manually calculated results for a small dataset."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from duebook.catalog import JOBS
from tests.support import (
    account,
    assert_same_rows,
    invoice,
    order,
    payment,
    collect_rows,
    settings,
    vendor,
    write_parquet,
    write_tables,
)

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
RECEIVED_ON, PREPAID_ON, BILLED_ON, REBILLED_ON = (
    date(2026, 1, day) for day in (5, 9, 10, 13)
)
MAKER = ("V1", "Maker V1", "Logistics", "EMEA")
STRANGER = ("V2", None, None, None)


def scorecard_rows(category: str, region: str, *metrics: object) -> list[tuple]:
    """Build the detail row and both subtotals, whose metrics are identical for a single vendor."""
    groups = [(category, region), (category, "All"), ("All", region)]
    return [(*group, *metrics) for group in groups]


# Complete expected output of each job for the ``data_dir`` tables, as of 2026-08-15.
EXPECTED_RESULTS = {
    "ap_aging_buckets": [("90+ Days", 5, 1, 100, 100, 187, 187, 0)],
    "dpo_by_vendor": [(*MAKER, 3, 304, 23, 30, -7, 1, Decimal("33.3"), 10)],
    "vendor_spend_concentration": [
        (*MAKER, 3, 304, 1, 76, 76, "Core 80% of spend"),
        (*STRANGER, 1, 96, 2, 24, 100, "Long tail"),
    ],
    "spend_by_category": [
        ("Logistics", 3, 1, 304, 0.76, 304),
        ("Unknown", 1, 1, 96, 0.24, 96),
    ],
    "non_po_spend": [("Plant", 2026, 4, 4, 400, 1, 96, 0, 0, 0.24)],
    "cost_center_spend": [
        (False, "Plant", "C1", 4, 400),
        (False, "Plant", "C2", 0, 0),
        (True, "Total", "Total", 4, 400),
    ],
    "open_po_commitments": [
        (
            "O3",
            "V1",
            "Maker V1",
            JANUARY,
            "Closed",
            RECEIVED_ON,
            100,
            "Received not invoiced",
            226,
        ),
        (
            "O4",
            "V1",
            "Maker V1",
            JANUARY,
            "Closed",
            None,
            100,
            "Ordered not received",
            226,
        ),
    ],
    "vendor_running_balance": [
        ("PAYMENT", "P3", "V1", PREPAID_ON, Decimal("-111.5"), 1, Decimal("-111.5")),
        ("INVOICE", "I1", "V1", BILLED_ON, 100, 2, Decimal("-11.5")),
        ("INVOICE", "I3", "V1", BILLED_ON, 104, 3, Decimal("92.5")),
        ("INVOICE", "I2", "V1", REBILLED_ON, 100, 4, Decimal("192.5")),
        ("PAYMENT", "P1", "V1", date(2026, 2, 9), -60, 5, Decimal("132.5")),
        ("PAYMENT", "P2", "V1", date(2026, 2, 19), -30, 6, Decimal("102.5")),
        ("INVOICE", "I4", "V2", BILLED_ON, 96, 1, 96),
    ],
    "invoice_terms_deviation": [("V1", "NET30", 30, 3, 1, 0, 100, -1.0)],
    "duplicate_invoice_clusters": [
        ("I1", "V1", BILLED_ON, 100, "I1", True, 2, 100),
        ("I2", "V1", REBILLED_ON, 100, "I1", False, 2, 100),
    ],
    "match_exceptions_from_duplicates": [("O1", "V1", 100, 200, 1, 100, "DUPLICATE")],
    "monthly_invoiced_vs_paid": [
        (JANUARY, "Jan 2026", 4, 400, 1, Decimal("111.5")),
        (FEBRUARY, "Feb 2026", 0, None, 2, 90),
    ],
    "payables_by_due_month": [(FEBRUARY, 2026, 11, 4, 400, 100, 100, 100)],
    "dashboard_kpi_cards": [
        *scorecard_rows(
            "Logistics", "EMEA", 3, 304, 100, 100, 1, 1.0, Decimal("201.5"), 23.0
        ),
        *scorecard_rows("Unknown", "Unknown", 1, 96, None, None, 0, None, None, None),
        ("All", "All", 4, 400, 100, 100, 1, 1.0, Decimal("201.5"), 23.0),
    ],
    "dashboard_risk_cards": [
        *scorecard_rows("Logistics", "EMEA", 1, 100, 1),
        ("All", "All", 1, 100, 1),
    ],
    "check_fx_totals": [
        ("raw_purchase_orders", "USD", 4, 400, 400, 0, 0),
        ("raw_invoices", "USD", 4, 400, 400, 0, 0),
        ("raw_payments", "USD", 2, 90, 90, 0, 0),
        ("raw_payments", "EUR", 1, 100, Decimal("111.5"), 0, 0),
    ],
    "check_vendor_currency": [("V1", "EUR", "USD", 0, 0, 1, PREPAID_ON, PREPAID_ON)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        raw_gl_accounts=[account(), account("A2", cost_center="c2")],
        raw_vendors=[vendor()],
        raw_purchase_orders=[
            *map(order, ("O1", "O2", "O3")),
            order("O4", goods_receipt_date=None),
        ],
        raw_invoices=[
            invoice("I1", status="Paid"),
            invoice("I2", invoice_date="2026-01-13"),
            invoice("I3", po_id="O2", amount="104", status="Paid"),
            invoice("I4", po_id=None, vendor_id="V2", amount="96", status="Paid"),
        ],
        raw_payments=[
            *[payment("P1", amount_paid="60")] * 2,
            payment("P2", amount_paid="30", payment_date="2026-02-19"),
            payment("P3", invoice_id="I3", currency="EUR", payment_date="2026-01-09"),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_same_rows(JOBS[job](spark, data_dir).collect(), EXPECTED_RESULTS[job])


def test_vendor_risk_scorecard(spark, data_dir):
    assert collect_rows(JOBS["vendor_risk_scorecard"](spark, data_dir)) == [
        ("V1", "Maker V1", 304, 0.76, 100, 0, (30 + 40 - 1) / 3, 1, 1, 1),
        ("V2", None, 96, 0.24, 0, 96, None, 0, 0, 0),
    ]


def test_procure_to_pay_cycle_per_order(spark, data_dir):
    cycles_df = JOBS["procure_to_pay_cycle"](spark, data_dir).drop(
        "vendor_id", "po_date"
    )
    assert collect_rows(cycles_df) == [
        ("O1", 2, 200, BILLED_ON, 2, 90, date(2026, 2, 19), "Invoiced", 4, 9, None),
        ("O2", 1, 104, BILLED_ON, 1, 111.5, date(2026, 1, 9), "Paid", 4, 9, 8),
        ("O3", 0, 0, None, 0, 0, None, "Received", 4, None, None),
        ("O4", 0, 0, None, 0, 0, None, "Ordered", None, None, None),
    ]


def test_detects_payment_inconsistencies(spark, data_dir):
    issues_df = JOBS["check_payment_consistency"](spark, data_dir)
    assert collect_rows(
        issues_df, "invoice_id", "payment_count", "paid_usd", "problems"
    ) == [
        ("I1", 2, 90, "SEVERAL_PAYMENTS,AMOUNT_DIFFERS"),
        ("I3", 1, 111.5, "CURRENCY_DIFFERS,IMPLAUSIBLE_DATE"),
        ("I4", 0, 0, "PAID_WITHOUT_PAYMENT"),
    ]


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, raw_invoices=None)
    for month in range(12):
        path = Path(
            data_dir, "raw_invoices.parquet", f"month={month}", "part-0.parquet"
        )
        write_parquet(
            path,
            "raw_invoices",
            [invoice(f"{row_index}-{month}") for row_index in range(200)],
        )
    sample = collect_rows(
        JOBS["raw_row_sample"](spark, data_dir), "sample_no", "raw_row"
    )
    assert len({row.partition("-")[0] for _, row in sample}) >= 4
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            collect_rows(
                JOBS["raw_row_sample"](spark, data_dir), "sample_no", "raw_row"
            )
            == sample
        )
