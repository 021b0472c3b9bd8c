"""Streaming payment-to-invoice matching that handles out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.layers.facts import build_settlements
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.operators.sets import union_by_name
from duebook.sources.warehouse import Warehouse
from duebook.streaming.runner import (
    append_batch,
    process_available_batches,
    filter_to_batch_range,
)

_INVOICE_COLUMNS = ("invoice_id", "vendor_id", "invoice_date", "due_date")
_PAYMENT_COLUMNS = ("payment_id", "invoice_id", "payment_date", "amount_paid_usd")
_MATCH_COLUMNS = (
    "payment_id",
    "invoice_id",
    "vendor_id",
    "payment_date",
    "amount_paid_usd",
    "days_to_pay",
    "days_late",
)


def match_payments(
    invoices: DataFrame, payments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Join two streams of valid rows, append each distinct match once and return all matches.

    A matching row can arrive arbitrarily late, so the full history must be retained. It is stored
    in a table rather than in the state of a stream-stream join, which would also send all
    payments for one invoice to a single task.
    """
    inbox = warehouse.table("payment_matching", "inbox")
    matches = warehouse.table("payment_matching", "matches")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        history = filter_to_batch_range(inbox.read(), batch, "invoice_id")
        referenced_ids = _select_payments(batch).select("invoice_id").distinct()
        referenced_invoices = _select_invoices(
            lookup_join(history, referenced_ids, "invoice_id", "left_semi")
        )
        prior_payments = _select_payments(history.filter(F.col("batch_id") < batch_id))
        batch_matches = union_by_name(
            [
                build_settlements(_select_payments(batch), referenced_invoices).select(
                    *_MATCH_COLUMNS
                ),
                build_settlements(prior_payments, _select_invoices(batch)).select(
                    *_MATCH_COLUMNS
                ),
            ]
        ).distinct()
        if matches.exists():
            # Redelivered rows reproduce earlier matches, so drop those already stored.
            matches_in_range = filter_to_batch_range(
                matches.read(), batch, "invoice_id"
            )
            existing = lookup_join(
                matches_in_range,
                broadcast_if_small(batch_matches),
                _MATCH_COLUMNS,
                "left_semi",
            )
            batch_matches = batch_matches.join(
                existing, list(_MATCH_COLUMNS), "left_anti"
            )
        append_batch(matches, batch_matches, batch_id, ["invoice_id"])

    combined = union_by_name(
        [invoices.select(*_INVOICE_COLUMNS), payments.select(*_PAYMENT_COLUMNS)]
    )
    process_available_batches(combined, inbox, match_batch, order=["invoice_id"])
    return matches.read().drop("batch_id")


def _select_invoices(df: DataFrame) -> DataFrame:
    return df.filter("payment_id IS NULL").select(*_INVOICE_COLUMNS).distinct()


def _select_payments(df: DataFrame) -> DataFrame:
    return df.filter("payment_id IS NOT NULL").select(*_PAYMENT_COLUMNS)
