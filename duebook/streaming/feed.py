"""Invoice feed ingestion. Each message holds the full new state of one invoice as raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import total_or_zero
from duebook.functions.text import empty_to_null
from duebook.layers import silver
from duebook.layers.dimensions import with_as_of_version
from duebook.policy import UNKNOWN
from duebook.sources.warehouse import Warehouse
from duebook.streaming.runner import (
    append_batch,
    process_available_batches,
    get_latest_revisions,
)


def valid_messages(messages: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the valid messages, parsed and validated with the invoice extract's rules."""
    return silver.get_valid_rows(
        messages, silver.INVOICES, fx_rates, keep=("feed_seq", "sent_at")
    )


def rejected_messages(messages: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw values and rejection ``reason``."""
    validated = silver.validate_rows(messages, silver.INVOICES, fx_rates)
    return validated.filter("reject_reason IS NOT NULL").select(
        "feed_seq",
        "sent_at",
        F.col("reject_reason").alias("reason"),
        *[
            empty_to_null(silver.raw_col(column)).alias(column)
            for column in silver.INVOICES.columns
        ],
    )


def ingest_feed(
    feed: DataFrame, fx_rates: DataFrame, versions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store each valid message exactly once and return all accepted messages.

    Messages are enriched with the vendor's payment terms as of the invoice date. Redelivered
    messages are deduplicated by ``feed_seq`` using streaming state.
    """
    accepted = warehouse.table("intake", "invoices")
    quarantine = warehouse.table("intake", "quarantine")

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        enriched = with_as_of_version(
            valid_messages(messages, fx_rates),
            versions,
            "invoice_date",
            vendor_version="version_number",
            payment_terms="payment_terms",
        )
        append_batch(accepted, enriched, batch_id)
        append_batch(quarantine, rejected_messages(messages, fx_rates), batch_id)

    process_available_batches(
        feed.dropDuplicates(["feed_seq"]),
        warehouse.table("intake", "inbox"),
        write_batch,
    )
    return accepted.read().drop("batch_id")


def track_daily_quality(
    feed: DataFrame, fx_rates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Track volume and quality metrics by sent date. Late messages update the day they were sent."""
    values = silver.INVOICES.values()
    is_valid = F.isnull("reject_reason")
    daily_metrics = (
        silver.validate_rows(
            feed.dropDuplicates(["feed_seq"]), silver.INVOICES, fx_rates
        )
        .groupBy(F.col("sent_at").cast("date").alias("sent_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(~is_valid).alias("invalid_messages"),
            F.count_if(is_valid & values["po_id"].isNull()).alias("non_po_messages"),
            F.count_if(is_valid & (values["status"] == UNKNOWN)).alias(
                "unknown_status_messages"
            ),
            total_or_zero("amount_usd", is_valid).alias("valid_usd"),
        )
    )
    revisions = warehouse.table("feed_quality", "days")
    process_available_batches(daily_metrics, revisions, output_mode="update")
    return get_latest_revisions(revisions.read(), ["sent_date"])
