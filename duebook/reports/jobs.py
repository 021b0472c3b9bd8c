"""Report entry points. Each runs on a directory of raw tables or on a warehouse's star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.layers.books import Books
from duebook.policy import AS_OF
from duebook.reports import (
    aging,
    budget,
    duplicates,
    estimates,
    matching,
    payments,
    spend,
    vendors,
)
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize


def ap_aging_buckets(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group unpaid invoices into five aging buckets by days past due."""
    return aging.aging_buckets(Books.open(spark, data_dir, narrow=True).invoices, as_of)


def unpaid_invoice_detail(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the unpaid invoices that make up the aging buckets."""
    books = Books.open(spark, data_dir, narrow=True)
    return aging.unpaid_invoices(books.invoices, books.versions, as_of)


def top_overdue_invoices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 10
) -> DataFrame:
    """Return the invoices with the most days past due."""
    books = Books.open(spark, data_dir, narrow=True)
    return aging.longest_overdue(books.invoices, books.versions, as_of, count)


def month_end_aging_history(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 9, 30),
    end: date = date(2026, 7, 31),
) -> DataFrame:
    """Rebuild historical month-end aging buckets from invoice and payment dates."""
    books = Books.open(spark, data_dir)
    return aging.aging_history(books.invoices, books.payments, start, end)


def dpo_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare days payable outstanding (DPO) with payment terms for each vendor."""
    books = Books.open(spark, data_dir)
    return payments.days_payable(books.invoices, books.payments, books.versions)


def vendor_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vendor's statement with a running balance."""
    books = Books.open(spark, data_dir)
    return payments.vendor_statements(books.invoices, books.payments)


def invoice_terms_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors whose invoices deviate from the payment terms in effect at the time."""
    books = Books.open(spark, data_dir)
    return payments.terms_deviation(books.invoices, books.versions)


def vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by spend and flag those that make up the top 80 percent of spend."""
    books = Books.open(spark, data_dir)
    return spend.concentration(books.invoices, books.versions)


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by vendor category, both as of the invoice date and current."""
    books = Books.open(spark, data_dir)
    return spend.by_category(books.invoices, books.versions)


def non_po_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-PO spend by department and fiscal quarter."""
    books = Books.open(spark, data_dir)
    return spend.without_order(books.invoices, books.orders, books.accounts)


def duplicate_invoice_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate invoice pairs and recommend an action for each."""
    books = Books.open(spark, data_dir)
    return duplicates.build_pair_report(books.invoices, books.versions)


def duplicate_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster connected duplicate pairs into cases and compute each case's exposure."""
    return duplicates.group_duplicate_cases(Books.open(spark, data_dir).invoices)


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order's invoiced total against its PO amount and goods receipt."""
    books = Books.open(spark, data_dir)
    return matching.build_match_report(books.orders, books.invoices, books.versions)


def match_exception_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoices for over-billed and under-billed orders."""
    books = Books.open(spark, data_dir)
    return matching.exception_invoices(books.orders, books.invoices)


def match_exceptions_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify match exceptions as caused by duplicate invoices, price or both."""
    books = Books.open(spark, data_dir)
    return matching.exception_causes(books.orders, books.invoices)


def open_po_commitments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List non-cancelled orders that have no invoices."""
    books = Books.open(spark, data_dir)
    return matching.unbilled_orders(books.orders, books.invoices, books.versions, as_of)


def procure_to_pay_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order through goods receipt, invoicing and payment."""
    books = Books.open(spark, data_dir)
    return matching.order_cycles(books.orders, books.invoices, books.payments)


def vendor_history_at_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's terms and category as of each invoice date, with the current values."""
    books = Books.open(spark, data_dir)
    return vendors.history_at_invoice(books.invoices, books.versions)


def vendor_terms_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment terms by effective period, with the invoices in each period."""
    books = Books.open(spark, data_dir)
    return vendors.terms_by_period(books.invoices, books.versions)


def vendor_risk_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Combine all risk metrics into one row per vendor."""
    books = Books.open(spark, data_dir)
    return vendors.risk_scorecard(
        books.orders, books.invoices, books.payments, books.versions, as_of
    )


def related_vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor IDs that appear to be the same supplier, and sum their spend."""
    books = Books.open(spark, data_dir)
    return vendors.related_groups(books.orders, books.invoices, books.versions)


def budget_vs_actual(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each department's spend with its budget.

    Unbudgeted spend is written to ``exceptions/spend_outside_budget``.
    """
    books = Books.open(spark, data_dir)
    account_spend = materialize(budget.spend_per_account(books.invoices))
    budget_lines = read_table(spark, data_dir, "budget_lines")
    unbudgeted = budget.unbudgeted_spend(account_spend, books.accounts, budget_lines)
    Warehouse(spark, warehouse_dir).publish(
        "exceptions", "spend_outside_budget", unbudgeted
    )
    return budget.compare_to_budget(account_spend, books.accounts, budget_lines)


def spend_outside_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend for unbudgeted departments and unknown accounts."""
    books = Books.open(spark, data_dir)
    lines = read_table(spark, data_dir, "budget_lines")
    return budget.unbudgeted_spend(
        budget.spend_per_account(books.invoices), books.accounts, lines
    )


def cost_center_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by department and cost center."""
    books = Books.open(spark, data_dir)
    return budget.spend_by_cost_center(
        budget.spend_per_account(books.invoices), books.accounts
    )


def approx_days_to_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days to pay per vendor category."""
    books = Books.open(spark, data_dir)
    return estimates.days_to_pay_percentiles(
        books.invoices, books.payments, books.versions
    )


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vendor and order counts on each department's invoices."""
    books = Books.open(spark, data_dir)
    return estimates.estimate_active_vendors(books.invoices, books.accounts)


def approx_dominant_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendors that account for at least 0.2 percent of spend."""
    return estimates.find_dominant_vendors(Books.open(spark, data_dir).invoices)
