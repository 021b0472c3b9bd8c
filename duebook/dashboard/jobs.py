"""Jobs that build the dashboard tables from a directory of raw tables or a loaded warehouse."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.dashboard import visuals
from duebook.dashboard.measures import HEADLINE_MEASURES
from duebook.dashboard.model import Dashboard, Selection
from duebook.layers.books import Books
from duebook.policy import AS_OF

# Default slicer selection for the aging page.
AGING_PAGE_SELECTION = Selection(
    days=(date(2025, 4, 1), date(2026, 7, 31)),
    values={
        "category": ("Raw Materials", "IT Services", "Logistics"),
        "region": ("North America", "EMEA"),
    },
)


def dashboard_free_filtering(
    spark: SparkSession,
    data_dir: str,
    measures: Collection[str] = HEADLINE_MEASURES,
    by: Sequence[str] = ("month_start", "category"),
    selection: Selection = Selection(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Evaluate measures by any grouping (default: all headline measures by month and category)."""
    return Dashboard(Books.open(spark, data_dir), selection, as_of).evaluate(
        measures, by
    )


def dashboard_kpi_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the payables KPIs for every category and region."""
    return visuals.kpi_cards(Dashboard(Books.open(spark, data_dir), as_of=as_of))


def dashboard_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate pairs and match exceptions for every category and region."""
    return visuals.risk_cards(Dashboard(Books.open(spark, data_dir)))


def dashboard_sliced_page(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = AGING_PAGE_SELECTION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the aging page's card and chart values for a slicer selection."""
    return visuals.aging_page(Dashboard(Books.open(spark, data_dir), selection, as_of))


def dashboard_slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the vendor slicers."""
    return visuals.slicer_values(Books.open(spark, data_dir).versions)


def monthly_invoiced_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoiced and paid amounts by month."""
    return visuals.monthly_trend(Dashboard(Books.open(spark, data_dir)))


def paid_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly payments month over month and year over year."""
    return visuals.paid_period_over_period(Dashboard(Books.open(spark, data_dir)))


def payables_by_due_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute cash requirements by invoice due month."""
    return visuals.cash_requirements(
        Dashboard(Books.open(spark, data_dir), as_of=as_of)
    )


def pareto_by_vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of spend by vendor name."""
    return visuals.pareto_curve(Dashboard(Books.open(spark, data_dir)))


def match_exception_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each invoiced order's variance by exception type."""
    return visuals.match_matrix(Books.open(spark, data_dir))
