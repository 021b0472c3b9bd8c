"""Tests for how dashboard slicers and groupings apply to each fact table."""

from datetime import date

import pytest

from duebook.dashboard.measures import MEASURES, Fact
from duebook.dashboard.model import ATTRIBUTES, NOT_OUTSTANDING, Dashboard, Selection
from tests.support import (
    account,
    create_books,
    invoice,
    order,
    payment,
    collect_rows,
    vendor,
)

FEBRUARY = (date(2026, 2, 1), date(2026, 2, 28))


@pytest.fixture(scope="module")
def books(spark):
    return create_books(
        spark,
        raw_gl_accounts=[account("A1"), account("A2", department="Lab")],
        raw_vendors=[vendor("V1"), vendor("V2", region="APAC"), vendor("V3")],
        raw_vendors_update=[
            vendor("V1", category="Consulting", last_update_date="2026-02-01")
        ],
        raw_purchase_orders=[order()],
        raw_invoices=[
            invoice("I1", status="Paid"),
            invoice("I2"),
            invoice("I3", vendor_id="V2", po_id=None, gl_account_id="A2", amount="200"),
            invoice(
                "I4",
                vendor_id="V3",
                po_id=None,
                invoice_date="2026-02-02",
                due_date="2026-09-01",
            ),
        ],
        raw_payments=[
            payment("this month", amount_paid="30"),
            payment("month before", payment_date="2026-01-31", amount_paid="20"),
            payment(
                "year before",
                payment_date="2025-02-28",
                amount_paid="5",
                invoice_id="gone",
            ),
        ],
    ).materialized("raw_invoices", "raw_payments", "vendor_versions")


def test_date_role_determines_invoices_in_period(books):
    def get_totals(date_role):
        dashboard = Dashboard(books, Selection(days=FEBRUARY, date_role=date_role))
        return collect_rows(
            dashboard.evaluate(["total_invoiced_usd", "total_paid_usd"])
        )

    assert get_totals("invoice_date") == [(100, 30)]
    assert get_totals("due_date") == [(400, 30)]


def test_prior_period_measures_include_dates_outside_slicer(books):
    dashboard = Dashboard(books, Selection(days=FEBRUARY))
    measures = [
        "total_paid_usd",
        "paid_prior_month_usd",
        "paid_last_year_usd",
        "paid_mom_ratio",
    ]
    assert collect_rows(dashboard.evaluate(measures)) == [(30, 20, 5, 0.5)]


def test_duplicate_pairs_use_first_invoice_date_and_match_exceptions_use_order_date(
    books,
):
    measures = ["invoice_count", "duplicate_pairs", "match_exceptions"]
    monthly_df = Dashboard(books).evaluate(measures, by=["month_year"])
    assert collect_rows(monthly_df) == [("Feb 2026", 1, 0, 0), ("Jan 2026", 3, 1, 1)]
    assert collect_rows(
        Dashboard(books, Selection(days=FEBRUARY)).evaluate(measures)
    ) == [(1, 0, 0)]


def test_lookback_is_unbounded_unless_configured(spark):
    books = create_books(spark, raw_payments=[payment(payment_date="2016-03-05")])

    def get_paid_last_year(**options):
        dashboard = Dashboard(books, **options)
        return collect_rows(
            dashboard.evaluate(["paid_last_year_usd"], by=["month_year"]).dropna()
        )

    assert get_paid_last_year() == [("Mar 2017", 100)]
    assert get_paid_last_year(look_back=FEBRUARY) == []


def test_vendor_slicers_use_point_in_time_attributes(books):
    dashboard = Dashboard(books, Selection(values={"category": ["Consulting"]}))
    assert collect_rows(dashboard.evaluate(["invoice_count", "total_paid_usd"])) == [
        (0, None)
    ]


def test_measure_repeats_across_unrelated_attributes(books):
    result_df = Dashboard(books).evaluate(["match_exceptions"], by=["department"])
    assert collect_rows(result_df) == [("Lab", 1), ("Plant", 1)]


def test_payments_and_duplicate_pairs_inherit_invoice_account(books):
    result_df = Dashboard(books).evaluate(
        ["total_paid_usd", "duplicate_pairs"], by=["department"]
    )
    assert collect_rows(result_df) == [("Plant", 50, 1), ("Unknown", 5, 0)]


@pytest.mark.parametrize("fact", Fact)
def test_every_measure_works_with_every_attribute(books, fact):
    measures = [name for name, measure in MEASURES.items() if measure.fact is fact]
    assert len(Dashboard(books).evaluate(measures, by=ATTRIBUTES).collect()) >= 4


def test_groups_outstanding_amount_by_aging_bucket(books):
    result_df = Dashboard(books).evaluate(
        ["total_outstanding_usd"], by=["aging_bucket"]
    )
    assert collect_rows(result_df) == [
        ("90+ Days", 300),
        ("Not Due", 100),
        (NOT_OUTSTANDING, None),
    ]


def test_cumulative_spend_ratio_is_equal_for_ties_and_respects_selection(books):
    def get_spend_ratios(selection):
        dashboard = Dashboard(books, selection)
        return collect_rows(
            dashboard.evaluate(["cumulative_spend_ratio"], by=["vendor_id"])
        )

    assert get_spend_ratios(Selection()) == [("V1", 0.8), ("V2", 0.8), ("V3", 1)]
    assert get_spend_ratios(Selection(values={"region": ["EMEA"]})) == [
        ("V1", 2 / 3),
        ("V3", 1),
    ]


def test_supports_grouping_by_all_attributes(books):
    result_df = Dashboard(books).evaluate(["invoice_count"], by=ATTRIBUTES)
    assert collect_rows(result_df.dropna(), "invoice_count") == [(1,)] * 4


@pytest.mark.parametrize(
    "question",
    [
        {"measures": ["profit"]},
        {"measures": ["invoice_count"], "by": ["colour"]},
        {"measures": ["cumulative_spend_ratio"], "by": ["region"], "subtotals": True},
    ],
)
def test_invalid_query_raises_value_error(books, question):
    with pytest.raises(ValueError):
        Dashboard(books).evaluate(**question)
