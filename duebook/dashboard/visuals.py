"""Queries for the dashboard's cards, charts and slicers."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.dashboard.measures import AGING_BUCKET_MEASURES
from duebook.dashboard.model import Dashboard
from duebook.functions.money import TOTAL, null_to_zero, percentage
from duebook.layers.books import Books
from duebook.layers.dimensions import build_calendar, with_as_of_version
from duebook.policy import CALENDAR_END, CALENDAR_START
from duebook.reports import matching

_SLICED_BY = ("category", "region")
_PAYABLES_CARDS = (
    "total_overdue_usd",
    "overdue_invoice_count",
    "overdue_ratio",
    "total_paid_usd",
    "avg_dpo_days",
)


def kpi_cards(dashboard: Dashboard) -> DataFrame:
    """Return the payables KPIs by category and region, with subtotals."""
    measures = (
        "invoice_count",
        "total_invoiced_usd",
        "total_outstanding_usd",
        *_PAYABLES_CARDS,
    )
    return dashboard.evaluate(measures, _SLICED_BY, subtotals=True)


def risk_cards(dashboard: Dashboard) -> DataFrame:
    """Return duplicate pairs, duplicate exposure and match exceptions by category and region."""
    measures = ("duplicate_pairs", "duplicate_exposure_usd", "match_exceptions")
    return dashboard.evaluate(measures, _SLICED_BY, subtotals=True)


def aging_page(dashboard: Dashboard) -> DataFrame:
    """Return the aging page's KPIs and bucket totals as a single row."""
    return dashboard.evaluate(
        ("total_outstanding_usd", *AGING_BUCKET_MEASURES, *_PAYABLES_CARDS)
    )


def monthly_trend(dashboard: Dashboard) -> DataFrame:
    """Return invoiced and paid totals for each month with invoices or payments."""
    measures = (
        "invoice_count",
        "total_invoiced_usd",
        "payment_count",
        "total_paid_usd",
    )
    return dashboard.evaluate(
        measures, ("month_start", "month_year")
    ).withColumnsRenamed(
        {"total_invoiced_usd": "invoiced_usd", "total_paid_usd": "paid_usd"}
    )


def paid_period_over_period(dashboard: Dashboard) -> DataFrame:
    """Return current, prior-month and prior-year payment totals for every calendar month."""
    measures = (
        "total_paid_usd",
        "paid_prior_month_usd",
        "paid_last_year_usd",
        "paid_mom_ratio",
    )
    bounded_dashboard = replace(dashboard, look_back=(CALENDAR_START, CALENDAR_END))
    paid = bounded_dashboard.evaluate(measures, ["month_start"])
    months = build_calendar(paid.sparkSession, CALENDAR_START, CALENDAR_END).filter(
        "day_of_month = 1"
    )
    return months.select(F.col("full_date").alias("month_start")).join(
        paid, "month_start", "left"
    )


def cash_requirements(dashboard: Dashboard) -> DataFrame:
    """Aggregate invoices by due month, with a running total of the outstanding amount."""
    by_due_date = replace(
        dashboard, selection=replace(dashboard.selection, date_role="due_date")
    )
    measure_aliases = {
        "invoice_count": "invoice_count",
        "total_invoiced_usd": "due_usd",
        "total_outstanding_usd": "outstanding_usd",
        "total_overdue_usd": "overdue_usd",
    }
    monthly_totals = by_due_date.evaluate(
        measure_aliases, ("month_start", "fiscal_year", "fiscal_period")
    )
    # An unpartitioned window is safe here: there is one row per month regardless of invoice volume.
    running_total = F.sum(null_to_zero("outstanding_usd")).over(
        Window.orderBy("month_start")
    )
    return monthly_totals.withColumnsRenamed(measure_aliases).withColumn(
        "cumulative_outstanding_usd", running_total.cast(TOTAL)
    )


def pareto_curve(dashboard: Dashboard) -> DataFrame:
    """Return spend and cumulative spend ratio by vendor name; ties get the same ratio."""
    return dashboard.evaluate(
        ("total_invoiced_usd", "cumulative_spend_ratio"), ["vendor_name"]
    )


def match_matrix(books: Books) -> DataFrame:
    """Return each billed order's percentage variance, pivoted by exception type."""
    billed = matching.billed_orders(books.orders, books.invoices).withColumns(
        {
            "kind": matching.exception_type(),
            "pct": percentage(matching.variance(), "po_amount"),
        }
    )
    exception_type = F.col("kind")
    variance_pct = F.col("pct")
    return with_as_of_version(billed, books.versions, "po_date", "vendor_name").select(
        "po_id",
        "vendor_name",
        F.when(exception_type == "Over-billed", variance_pct).alias("over_billed"),
        F.when(exception_type == "Under-billed", variance_pct).alias("under_billed"),
        F.when(exception_type == "Within tolerance", variance_pct).alias(
            "within_tolerance"
        ),
        (exception_type == "Unassessable").alias("unassessable"),
    )


def slicer_values(versions: DataFrame) -> DataFrame:
    """Return the distinct vendor slicer values, with version and vendor counts for each."""
    attributes = [*_SLICED_BY, "payment_terms"]
    return (
        versions.unpivot(
            ["vendor_id", "is_current"], attributes, "attribute", "attribute_value"
        )
        .groupBy("attribute", "attribute_value")
        .agg(
            F.count("*").alias("version_count"),
            F.countDistinct("vendor_id").alias("vendor_count"),
            F.count_if("is_current").alias("current_vendor_count"),
        )
    )
