"""Feed job entry points. Each processes all available data in a directory of raw tables.

When rerun with the same ``warehouse_dir``, a job processes only new files and resumes correctly
after an interruption. Without one, it starts from scratch under the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.layers import silver
from duebook.layers.books import Books
from duebook.operators.history import END, START
from duebook.operators.joins import lookup_join
from duebook.policy import FEED_AS_OF
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize
from duebook.streaming import alerts, balances, feed, matching
from duebook.streaming.journal import InvoiceJournal, split_by_sequence
from duebook.streaming.runner import FILES_PER_BATCH, read_stream


def invoice_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert the stored feed into the invoice table in batches, avoiding a full reload.

    Batches are posted to a journal, skipping messages consumed by earlier runs. The table
    ``silver/current_invoices`` always has one row per invoice, as of the last complete run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = read_table(spark, data_dir, "invoice_feed")
    fx_rates = read_table(spark, data_dir, "fx_rates")
    rejected = feed.rejected_messages(messages, fx_rates).distinct()
    warehouse.publish("quarantine", "invoice_feed", rejected)
    invoices = Books.open(spark, data_dir).invoices
    journal = InvoiceJournal(warehouse.table("silver", "invoice_journal"), invoices)
    current = warehouse.table("silver", "current_invoices")
    if not current.exists():
        current.replace(journal.current(), "opening")

    consumed = warehouse.table("silver", "consumed_messages")
    if consumed.exists():
        messages = materialize(
            lookup_join(messages, consumed.read(), "feed_seq", "left_anti")
        )
    for label, batch in split_by_sequence(messages, batches):
        journal.post(feed.valid_messages(batch, fx_rates), label)
        consumed.append(batch.select("feed_seq").distinct(), label)
        consumed.merge_appends(["feed_seq"])
    return current.replace(journal.current(), warehouse.run_id)


def stream_invoice_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate, convert and enrich invoice messages as they arrive, storing each exactly once."""
    versions = Books.open(spark, data_dir).versions
    return feed.ingest_feed(
        read_stream(spark, data_dir, "invoice_feed", files_per_batch),
        read_table(spark, data_dir, "fx_rates"),
        materialize(
            versions.select("vendor_id", "version_number", "payment_terms", START, END)
        ),
        Warehouse(spark, warehouse_dir),
    )


def stream_daily_feed_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor the feed's daily volume, rejected messages and flagged values."""
    return feed.track_daily_quality(
        read_stream(spark, data_dir, "invoice_feed", files_per_batch),
        read_table(spark, data_dir, "fx_rates"),
        Warehouse(spark, warehouse_dir),
    )


def stream_open_payables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Update each vendor's balance as invoices are entered, corrected and paid."""
    messages = _read_valid_messages(spark, data_dir, files_per_batch)
    invoices = Books.open(spark, data_dir).invoices
    return balances.track_open_payables(
        messages, invoices, as_of, Warehouse(spark, warehouse_dir)
    )


def stream_po_overbilling(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track purchase orders whose cumulative billing exceeds the tolerance."""
    books = Books.open(spark, data_dir)
    messages = _read_valid_messages(spark, data_dir, files_per_batch)
    warehouse = Warehouse(spark, warehouse_dir)
    return balances.track_over_billed_orders(
        messages, books.invoices, books.orders, warehouse
    )


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on suspected duplicate invoices as they arrive, before the payment run."""
    messages = _read_valid_messages(spark, data_dir, files_per_batch)
    invoices = Books.open(spark, data_dir, narrow=True).invoices
    return alerts.detect_duplicate_alerts(
        messages, invoices, Warehouse(spark, warehouse_dir)
    )


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match payments to invoices as both arrive, with days to pay and days late."""
    fx_rates = read_table(spark, data_dir, "fx_rates")

    def read_valid_stream(table_name: str) -> DataFrame:
        stream = read_stream(spark, data_dir, table_name, files_per_batch)
        return silver.get_valid_rows(stream, silver.RULES[table_name], fx_rates)

    invoices = read_valid_stream("raw_invoices")
    payments = read_valid_stream("raw_payments")
    return matching.match_payments(invoices, payments, Warehouse(spark, warehouse_dir))


def _read_valid_messages(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    messages = read_stream(spark, data_dir, "invoice_feed", files_per_batch)
    return feed.valid_messages(messages, read_table(spark, data_dir, "fx_rates"))
