"""Streaming alerts for suspected duplicate invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.reports.duplicates import DUPLICATE_RULE, RULE_COLUMNS, days_apart
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize
from duebook.streaming.runner import (
    INITIAL_BATCH_ID,
    append_batch,
    process_available_batches,
    filter_to_batch_range,
)


def detect_duplicate_alerts(
    messages: DataFrame, invoices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append an alert for each suspected duplicate pair introduced by a stream of valid messages.

    The ``sightings`` state table stores each distinct (invoice ID, vendor, amount, date) record.
    A message that repeats a known record, such as a status change, emits no alert, and corrections
    do not retract earlier alerts. Each pair is emitted exactly once, by the micro-batch that
    delivers the second of its two records.
    """
    inbox_table = warehouse.table("duplicate_alerts", "inbox")
    state_table = warehouse.table("duplicate_alerts", "sightings")
    alerts_table = warehouse.table("duplicate_alerts", "alerts")
    date_col = DUPLICATE_RULE.day
    append_batch(
        state_table, invoices.select(*RULE_COLUMNS), INITIAL_BATCH_ID, [date_col]
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.distinct()
        prior_state = filter_to_batch_range(state_table.read(), batch, date_col)
        seen = lookup_join(
            prior_state, broadcast_if_small(incoming), RULE_COLUMNS, "semi"
        )
        unseen = incoming.join(broadcast_if_small(seen), incoming.columns, "left_anti")
        appended = append_batch(state_table, unseen, batch_id, [date_col])
        in_range = filter_to_batch_range(
            state_table.read(), appended, date_col, DUPLICATE_RULE.days
        )
        candidates = materialize(DUPLICATE_RULE.within_reach(in_range, of=appended))
        pairs = DUPLICATE_RULE.pairs(
            candidates, involving=F.col("batch_id") == batch_id
        )
        new_alerts = pairs.select(
            F.col("lower.invoice_id").alias("invoice_1"),
            F.col("higher.invoice_id").alias("invoice_2"),
            "lower.vendor_id",
            "lower.amount",
            F.col("lower.invoice_date").alias("invoice_1_date"),
            F.col("higher.invoice_date").alias("invoice_2_date"),
            days_apart().alias("days_apart"),
        )
        append_batch(alerts_table, new_alerts, batch_id)

    process_available_batches(messages.select(*RULE_COLUMNS), inbox_table, emit_alerts)
    return alerts_table.read().drop("batch_id")
