"""The feed jobs give one result whatever the order of arrival, the batches and the stops."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duebook.streaming import jobs
from duebook.streaming.runner import append_batch, filter_to_batch_range
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_matches_sql_definition,
    get_final_plan,
    invoice,
    order,
    collect_rows,
    stop_before_publishing,
    write_parquet,
    write_tables,
)


def write_delivery(data_dir: str, table: str, number: int, rows: list[dict]) -> None:
    write_parquet(
        Path(data_dir) / f"{table}.parquet" / f"delivery-{number}.parquet", table, rows
    )


def make_message(feed_seq: int, invoice_id: str, **values: str) -> dict:
    return invoice(
        invoice_id, feed_seq=feed_seq, sent_at=datetime(2026, 9, 1), **values
    )


@pytest.mark.parametrize(
    ("job", "streamed", "last_table_written"),
    [
        (jobs.stream_invoice_intake, ["invoice_feed"], "intake/quarantine"),
        (jobs.stream_daily_feed_quality, ["invoice_feed"], "feed_quality/days"),
        (jobs.stream_open_payables, ["invoice_feed"], "open_payables/balances"),
        (jobs.stream_po_overbilling, ["invoice_feed"], "over_billing/balances"),
        (jobs.stream_duplicate_alerts, ["invoice_feed"], "duplicate_alerts/alerts"),
        (
            jobs.stream_payment_matching,
            ["raw_invoices", "raw_payments"],
            "payment_matching/matches",
        ),
    ],
)
def test_shuffled_overlapping_deliveries_with_a_stop_in_mid_batch(
    spark, warehouse, tmp_path, job, streamed, last_table_written
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "data", **(tables | dict.fromkeys(streamed)))

    def deliver_part(number: int) -> None:
        for name in streamed:
            repeated = random.Random(number).sample(tables[name], 40)
            write_delivery(data_dir, name, number, tables[name][number::3] + repeated)

    deliver_part(0)
    deliver_part(1)
    with stop_before_publishing(warehouse, last_table_written, "batch-1"):
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(spark, data_dir, warehouse.root, files_per_batch=1)
    deliver_part(2)
    result = job(spark, data_dir, warehouse.root, files_per_batch=1)

    assert_matches_sql_definition(result, job.__name__, data_dir)
    labels = warehouse.table(*last_table_written.split("/")).labels()
    assert labels[-3:] == ["batch-0", "batch-1", "batch-2"]


def test_a_correction_moves_a_balance_and_a_stale_message_does_not(
    spark, warehouse, tmp_path
):
    opening = [invoice("I1"), invoice("I2", due_date="2026-12-01", amount="7")]
    data_dir = write_tables(tmp_path / "data", raw_invoices=opening, invoice_feed=None)

    def balances():
        return collect_rows(jobs.stream_open_payables(spark, data_dir, warehouse.root))

    assert balances() == [("V1", 2, 107, 100, date(2026, 2, 9))]
    write_delivery(
        data_dir,
        "invoice_feed",
        0,
        [make_message(9, "I1", vendor_id="V2", amount="60")],
    )
    assert balances() == [
        ("V1", 1, 7, 0, date(2026, 12, 1)),
        ("V2", 1, 60, 60, date(2026, 2, 9)),
    ]
    late = [
        make_message(8, "I1"),
        make_message(10, "I1", amount="n/a"),
        make_message(11, "I2", status="Paid"),
    ]
    write_delivery(data_dir, "invoice_feed", 1, late)
    assert balances() == [("V2", 1, 60, 60, date(2026, 2, 9))]


def test_rebooking_an_invoice_moves_the_over_billing_to_the_other_order(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_purchase_orders=[order("O1"), order("O2")],
        raw_invoices=[invoice("I1", amount="105.01")],
        invoice_feed=[make_message(1, "I1", amount="105.01", po_id="O2")],
    )
    listed = jobs.stream_po_overbilling(spark, data_dir)
    assert collect_rows(listed, "po_id", "invoice_count", "newly_over") == [
        ("O2", 1, True)
    ]


def test_pairs_of_the_extract_raise_no_alert_before_any_message(spark, tmp_path):
    pair = [invoice("I1"), invoice("I2")]
    data_dir = write_tables(tmp_path, raw_invoices=pair, invoice_feed=None)
    assert jobs.stream_duplicate_alerts(spark, data_dir).isEmpty()


def test_an_invalid_message_is_quarantined_once(spark, warehouse, tmp_path):
    feed = [make_message(1, "I1", currency="XXX")] * 2 + [make_message(2, "I2")]
    data_dir = write_tables(tmp_path / "data", invoice_feed=feed)
    accepted = jobs.stream_invoice_intake(spark, data_dir, warehouse.root)
    assert collect_rows(accepted, "feed_seq") == [(2,)]
    quarantine = warehouse.read("intake", "quarantine")
    assert collect_rows(quarantine, "feed_seq", "reason", "currency") == [
        (1, "UNKNOWN_CURRENCY", "XXX")
    ]


def test_an_upsert_resumes_even_with_other_batch_boundaries(
    spark, awkward_dir, warehouse
):
    with stop_before_publishing(
        warehouse, "silver/invoice_journal", "to-299"
    ), pytest.raises(Stop):
        jobs.invoice_feed_upsert(spark, awkward_dir, warehouse.root, batches=3)
    assert len(warehouse.table("silver", "invoice_journal").labels()) == 3
    resumed = jobs.invoice_feed_upsert(spark, awkward_dir, warehouse.root, batches=2)
    assert_matches_sql_definition(resumed, "invoice_feed_upsert", awkward_dir)
    assert not warehouse.read("quarantine", "invoice_feed").isEmpty()
    assert collect_rows(warehouse.read("silver", "current_invoices")) == collect_rows(
        resumed
    )


def test_an_upsert_merges_only_messages_that_it_has_not_consumed(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", invoice_feed=[make_message(1, "I1"), make_message(9, "I2")]
    )
    jobs.invoice_feed_upsert(spark, data_dir, warehouse.root, batches=1)
    write_delivery(data_dir, "invoice_feed", 0, [make_message(5, "I1", amount="7")])
    current = jobs.invoice_feed_upsert(spark, data_dir, warehouse.root, batches=1)
    assert collect_rows(current, "invoice_id", "amount") == [("I1", 7), ("I2", 100)]
    assert (
        warehouse.table("silver", "invoice_journal")
        .labels()[-1]
        .startswith("seq-5-to-5-")
    )


def test_twenty_batches_leave_few_folders_and_a_batch_reads_only_its_span(
    spark, warehouse
):
    table = warehouse.table("stream", "history")
    for batch_id in range(20):
        append_batch(
            table, spark.range(10 * batch_id, 10 * batch_id + 10), batch_id, ["id"]
        )
    append_batch(table, spark.range(1), 3, ["id"])
    assert len(table.folders()) == 6
    assert collect_rows(table.read(), "id") == [(number,) for number in range(200)]

    nearby = filter_to_batch_range(table.read(), spark.range(42, 45), "id")
    assert collect_rows(nearby, "id") == [(42,), (43,), (44,)]
    assert "GreaterThanOrEqual(id,42), LessThanOrEqual(id,44)" in get_final_plan(nearby)
