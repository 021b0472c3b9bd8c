"""Profiling and data quality jobs that run directly on a directory of raw tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.concurrency import run_concurrently
from duebook.controls import history, integrity, raw, tieout
from duebook.controls.outcomes import results_to_df, enforce_controls
from duebook.functions.text import pass_or_fail
from duebook.layers import bronze, dimensions
from duebook.layers.books import Books
from duebook.policy import AS_OF, CALENDAR_END, CALENDAR_START
from duebook.reports.standard import STANDARD_REPORTS
from duebook.sources.tables import read_extracts, read_table
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize


def check_raw_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the formats and unparseable values in every date column."""
    return raw.date_formats(read_extracts(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, padding, spelling variants and length."""
    return raw.column_profile(read_extracts(spark, data_dir))


def profile_raw_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw variant of the categorical values with its canonical label."""
    return raw.vocabulary_variants(read_extracts(spark, data_dir))


def raw_row_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample random rows from each extract for a spot check against the source."""
    return raw.row_sample(read_extracts(spark, data_dir), size, seed)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the extracts and classify them as double loads or conflicts."""
    return raw.repeated_ids(read_extracts(spark, data_dir))


def check_repeated_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace invoice ids duplicated within an accepted file to their physical lines."""
    validated_df = bronze.validate_lines(
        read_table(spark, data_dir, "invoice_file_lines")
    )
    accepted_df = bronze.get_accepted_lines(
        validated_df, bronze.summarize_file_validation(validated_df)
    )
    return bronze.find_duplicate_records(accepted_df)


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five foreign keys between orders, invoices, payments, vendors and accounts."""
    return integrity.orphans(Books.open(spark, data_dir))


def check_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality flags per table and report unflagged imputed values."""
    return integrity.quality_flags(Books.open(spark, data_dir))


def flagged_record_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cleaned row that has a quality flag."""
    return integrity.flagged_records(Books.open(spark, data_dir))


def check_findings_survive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the business findings that remain after cleaning."""
    return integrity.findings(Books.open(spark, data_dir))


def check_fx_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction-currency and USD totals per currency."""
    return integrity.fx_totals(
        Books.open(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def check_calendar_cover(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Check that the calendar covers every date in the fact tables."""
    return integrity.calendar_cover(Books.open(spark, data_dir), start, end)


def check_payment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose payments are inconsistent with their status, amount, currency or date."""
    books = Books.open(spark, data_dir)
    return integrity.payment_problems(books.invoices, books.payments)


def check_vendor_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each vendor uses a single currency."""
    return integrity.foreign_currency_documents(Books.open(spark, data_dir))


def profile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three dimensions and report whether the vendor history is in use."""
    return integrity.dimension_profile(
        Books.open(spark, data_dir), dimensions.build_calendar(spark)
    )


def check_vendor_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two vendor extracts field by field."""
    extracts = read_extracts(spark, data_dir, ["raw_vendors", "raw_vendors_update"])
    return history.compare_vendor_extracts(*extracts.values())


def check_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy vendor dimension for current rows, overlaps and gaps."""
    return history.audit_version_ranges(
        read_table(spark, data_dir, "legacy_vendor_versions")
    )


def check_invoice_version_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that a legacy vendor dimension join would drop, duplicate or mismatch."""
    versions = read_table(spark, data_dir, "legacy_vendor_versions")
    return history.find_invoice_version_mismatches(
        Books.open(spark, data_dir).invoices, versions
    )


def check_report_tieout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reconcile the six standard reports with the fact tables.

    Internal consistency checks, such as percentages adding up to 100, are written to
    ``audit/report_shapes`` and stop the job if they fail. Vendors with an implausible DPO are
    written to ``exceptions/implausible_dpo``.
    """
    books = Books.open(spark, data_dir).materialized(
        "raw_invoices", "raw_payments", "raw_purchase_orders", "vendor_versions"
    )

    def build_report(name: str) -> DataFrame:
        report = STANDARD_REPORTS[name].build(books, as_of)
        return materialize(report) if name in (tieout.DPO, tieout.SPEND) else report

    jobs = [partial(build_report, name) for name in STANDARD_REPORTS]
    reports = dict(zip(STANDARD_REPORTS, run_concurrently(spark, jobs)))
    reconciliation = tieout.TieOut(reports, books)
    Warehouse(spark, warehouse_dir).publish_all(
        {
            ("audit", "report_shapes"): results_to_df(spark, reconciliation.shapes()),
            ("exceptions", "implausible_dpo"): tieout.implausible_dpo(
                reports[tieout.DPO]
            ),
        }
    )
    enforce_controls(reconciliation.shapes())
    reported = F.col("observed")
    expected = F.col("expected")
    return results_to_df(spark, reconciliation.totals()).select(
        "check_name",
        reported.alias("reported"),
        expected,
        pass_or_fail(reported == expected).alias("result"),
    )
