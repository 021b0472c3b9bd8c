"""An append-only journal that tracks the current state of every invoice.

A newer message reverses the invoice's current entry (``sign`` -1) and posts a new one (+1). Merging
a batch therefore appends rows without rewriting the table, and any balance is a signed sum.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.controls.outcomes import measure
from duebook.operators.dedup import first_per_key
from duebook.operators.joins import broadcast_if_small, lookup_join
from duebook.sources.store import StoredTable
from duebook.streaming.runner import filter_to_batch_range

_EXTRACT = "EXTRACT"
_ID_COLUMN = "invoice_id"
_VALUE_COLUMNS = (
    "vendor_id",
    "po_id",
    "gl_account_id",
    "invoice_date",
    "due_date",
    "amount",
    "currency",
    "amount_usd",
    "status",
)


class InvoiceJournal:
    """A journal backed by a stored table and initialized from the extract's clean invoices."""

    def __init__(self, table: StoredTable, initial_invoices: DataFrame):
        self._table = table
        if not table.exists():
            entries = initial_invoices.select(
                _ID_COLUMN,
                *_VALUE_COLUMNS,
                F.lit(None).cast("bigint").alias("last_feed_seq"),
                F.lit(_EXTRACT).alias("origin"),
                F.lit(1).alias("sign"),
            )
            table.replace(entries.orderBy(_ID_COLUMN), "extract")

    def entries(self) -> DataFrame:
        """Return all postings and reversals."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return the latest row per invoice, with its ``origin``: EXTRACT, UPDATED or INSERTED.

        Only invoices with feed messages are ranked. The remaining extract rows pass through.
        """
        entries = self.entries()
        is_extract = F.col("origin") == _EXTRACT
        updated_ids = broadcast_if_small(
            entries.filter(is_extract).filter("sign < 0").select(_ID_COLUMN)
        )
        unchanged = lookup_join(
            entries.filter(is_extract).drop("sign"),
            updated_ids,
            _ID_COLUMN,
            "left_anti",
        )
        return unchanged.unionByName(_get_latest_postings(entries.filter(~is_extract)))

    def post(self, messages: DataFrame, label: str) -> DataFrame:
        """Merge valid messages and return the resulting entries. Idempotent per ``label``.

        Messages no newer than the invoice's current entry are ignored, so out-of-order and
        duplicate deliveries are safe.
        """
        updates = first_per_key(messages, [_ID_COLUMN], [F.desc("feed_seq")]).select(
            _ID_COLUMN,
            F.struct(*_VALUE_COLUMNS, F.col("feed_seq").alias("last_feed_seq")).alias(
                "new"
            ),
        )
        entries_in_range = filter_to_batch_range(self.entries(), messages, _ID_COLUMN)
        affected = lookup_join(
            entries_in_range, updates.select(_ID_COLUMN), _ID_COLUMN, "left_semi"
        )
        current_postings = _get_latest_postings(affected).select(
            _ID_COLUMN,
            F.struct(*_VALUE_COLUMNS, "last_feed_seq", "origin").alias("old"),
        )
        new, old = F.col("new"), F.col("old")
        origin = F.when(old["origin"].isin(_EXTRACT, "UPDATED"), "UPDATED").otherwise(
            "INSERTED"
        )
        reversal = old.withField("sign", F.lit(-1))
        posting = new.withField("origin", origin).withField("sign", F.lit(1))
        entries = (
            updates.join(current_postings, _ID_COLUMN, "left")
            .filter(
                old["last_feed_seq"].isNull()
                | (new["last_feed_seq"] > old["last_feed_seq"])
            )
            .select(_ID_COLUMN, F.explode(F.array(reversal, posting)).alias("entry"))
            .filter("entry IS NOT NULL")
            .select(_ID_COLUMN, "entry.*")
        )
        posted = self._table.append(entries, label)
        self._table.merge_appends([_ID_COLUMN])
        return posted


def split_by_sequence(
    messages: DataFrame, max_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split stored messages into up to ``max_batches`` labelled batches by ``feed_seq`` range.

    Each label includes a checksum of all sequence numbers to avoid collisions with the labels of
    a different set of messages.
    """
    seq = F.col("feed_seq")
    seq_numbers = messages.select(seq).distinct()
    stats = measure(
        seq_numbers,
        first=F.min(seq),
        last=F.max(seq),
        checksum=F.bit_xor(F.xxhash64(seq)),
    )
    if stats["first"] is None:
        return
    width = (stats["last"] - stats["first"]) // max_batches + 1
    for low in range(stats["first"], stats["last"] + 1, width):
        high = min(low + width - 1, stats["last"])
        yield f"seq-{low}-to-{high}-of-{stats['checksum']}", messages.filter(
            seq.between(low, high)
        )


def _get_latest_postings(entries: DataFrame) -> DataFrame:
    postings = entries.filter("sign > 0").drop("sign")
    return first_per_key(postings, [_ID_COLUMN], [F.desc_nulls_last("last_feed_seq")])
