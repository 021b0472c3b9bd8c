"""Running balances derived from the invoice journal. Each batch updates only the affected keys."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.aging import is_unpaid
from duebook.functions.money import TOTAL, null_to_zero, total, total_or_zero
from duebook.operators.joins import lookup_join
from duebook.operators.sets import union_by_name
from duebook.operators.subtotals import add_up
from duebook.reports.matching import is_over_billed, variance
from duebook.sources.warehouse import Warehouse
from duebook.streaming.journal import InvoiceJournal
from duebook.streaming.runner import (
    INITIAL_BATCH_ID,
    append_batch,
    batch_label,
    process_available_batches,
    get_latest_revisions,
    filter_to_batch_range,
)


def track_open_payables(
    messages: DataFrame, invoices: DataFrame, as_of: date, warehouse: Warehouse
) -> DataFrame:
    """Update outstanding and overdue amounts per vendor and return vendors with open invoices.

    Balances are stored per due date, so the oldest due date can advance when an invoice is paid
    and a later call can use a different ``as_of`` date.
    """
    keys = ["due_date", "vendor_id"]

    def aggregate_unpaid(entries: DataFrame) -> DataFrame:
        usd = total(F.col("sign") * F.col("amount_usd")).alias("usd")
        return (
            entries.filter(is_unpaid())
            .groupBy(*keys)
            .agg(F.sum("sign").alias("invoices"), usd)
        )

    def update_balances(previous: DataFrame, entries: DataFrame) -> DataFrame:
        return add_up(union_by_name([previous, aggregate_unpaid(entries)]), keys)

    return (
        _maintain_balances(
            messages,
            invoices,
            warehouse,
            "open_payables",
            keys,
            aggregate_unpaid,
            update_balances,
        )
        .filter("invoices > 0")
        .groupBy("vendor_id")
        .agg(
            F.sum("invoices").alias("open_invoices"),
            total("usd").alias("outstanding_usd"),
            total_or_zero("usd", F.col("due_date") < as_of).alias("overdue_usd"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def track_over_billed_orders(
    messages: DataFrame, invoices: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update each order's billed total and ``is_over`` flag and return the over-billed orders.

    ``newly_over`` flags orders that were not over-billed by the initial invoices alone. Like those
    invoices, the orders are read only once, on the job's first run.
    """

    def update_balances(previous: DataFrame, entries: DataFrame) -> DataFrame:
        deltas = entries.groupBy("po_id").agg(
            F.sum("sign").alias("invoices"),
            total(F.col("sign") * F.col("amount")).alias("billed"),
        )
        return (
            previous.join(deltas, "po_id", "left")
            .withColumn(
                "invoice_count", F.col("invoice_count") + null_to_zero("invoices")
            )
            .withColumn(
                "total_invoiced",
                (F.col("total_invoiced") + null_to_zero("billed")).cast(TOTAL),
            )
            .withColumn("is_over", is_over_billed())
            .drop("invoices", "billed")
        )

    def initialize_balances(entries: DataFrame) -> DataFrame:
        unbilled = orders.selectExpr(
            "po_id",
            "vendor_id",
            "po_amount",
            "0 AS invoice_count",
            "0 AS total_invoiced",
        )
        return update_balances(unbilled, entries).withColumn(
            "was_over", F.col("is_over")
        )

    billing = _maintain_balances(
        messages,
        invoices,
        warehouse,
        "over_billing",
        ["po_id"],
        initialize_balances,
        update_balances,
    )
    return billing.filter("is_over").select(
        "po_id",
        "vendor_id",
        "po_amount",
        "invoice_count",
        "total_invoiced",
        variance().alias("excess_amount"),
        (~F.col("was_over")).alias("newly_over"),
    )


def _maintain_balances(
    messages: DataFrame,
    invoices: DataFrame,
    warehouse: Warehouse,
    area: str,
    keys: list[str],
    initialize_balances: Callable[[DataFrame], DataFrame],
    update_balances: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Post all available valid messages to a journal and return the latest balance for each key.

    ``initialize_balances`` builds one row per key from the journal's initial entries.
    ``update_balances`` computes new rows from the current rows of the keys affected by a batch and
    that batch's entries.
    """
    journal = InvoiceJournal(warehouse.table(area, "journal"), invoices)
    balances = warehouse.table(area, "balances")
    if not balances.exists():
        append_batch(
            balances, initialize_balances(journal.entries()), INITIAL_BATCH_ID, keys
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = journal.post(batch, batch_label(batch_id))
        balances_in_range = filter_to_batch_range(balances.read(), entries, keys[0])
        affected = lookup_join(
            balances_in_range, entries.select(*keys).distinct(), keys, "left_semi"
        )
        append_batch(
            balances,
            update_balances(get_latest_revisions(affected, keys), entries),
            batch_id,
            keys,
        )

    process_available_batches(messages, warehouse.table(area, "inbox"), process_batch)
    return get_latest_revisions(balances.read(), keys)
