"""Helpers for reading a table as a stream and processing each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.dedup import first_per_key
from duebook.sources.store import StoredTable
from duebook.sources.tables import SCHEMAS, table_path

# Limits the micro-batch size when catching up on a backlog.
FILES_PER_BATCH = 1000

# Batch ID for rows that existed before the stream started.
INITIAL_BATCH_ID = -1
_EMPTY_BATCH_ID = -2

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    # The braces make the path a glob, which a stream accepts for a single file or a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a batch's append, making replays idempotent."""
    return "opening" if batch_id == INITIAL_BATCH_ID else f"batch-{batch_id}"


def append_batch(
    table: StoredTable,
    df: DataFrame,
    batch_id: int,
    order: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Append rows with a ``batch_id`` column, unless that batch is already in the table.

    Batches are compacted as they accumulate and sorted by ``order``, which should match the column
    used with :func:`filter_to_batch_range`.
    """
    batch = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if batch_id == INITIAL_BATCH_ID:
        batch = batch.orderBy(*order)
    appended = table.append(batch, batch_label(batch_id))
    table.merge_appends(order)
    return appended


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str, margin_days: int = 0
) -> DataFrame:
    """Filter ``history`` to the batch's min/max range of ``column``, widened by ``margin_days``.

    The filter is pushed down to the scan, which skips out-of-range row groups when ``history`` is
    sorted by the column.
    """
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (
        F.lit(bound).cast(history.schema[column].dataType) for bound in bounds
    )
    if margin_days:
        lower = F.date_sub(lower, margin_days)
        upper = F.date_add(upper, margin_days)
    return history.filter(F.col(column).between(lower, upper))


def get_latest_revisions(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table where each batch appends its changed rows."""
    return first_per_key(revisions, keys, [F.desc("batch_id")]).drop("batch_id")


def process_available_batches(
    stream: DataFrame,
    inbox: StoredTable,
    on_batch: Callable[[DataFrame, int], object] | None = None,
    output_mode: str = "append",
    order: Sequence[str] = ("batch_id",),
) -> None:
    """Process all data that has arrived since the last call, then stop.

    Each micro-batch is appended to ``inbox`` and the stored copy is passed to ``on_batch``. That
    copy is a static table of known size, so Spark can broadcast it or split skewed partitions. On
    restart, Spark replays the unfinished batch with the same ID, so ``on_batch`` gets exactly-once
    semantics as long as it writes through :func:`append_batch`.
    """
    spark = inbox.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in inbox.labels():
            # Stateful operators save their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        stored_batch = append_batch(inbox, batch, batch_id, order)
        if on_batch is not None:
            on_batch(stored_batch.drop("batch_id"), batch_id)

    with _state_store_defaults(spark):
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{inbox.path}/_stream")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if not inbox.exists():
        # No data has arrived yet; an empty batch creates the tables for downstream readers.
        process_batch(spark.createDataFrame([], stream.schema), _EMPTY_BATCH_ID)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any settings the session has not configured.

    A query locks in these settings on its first start. State is stored in RocksDB because it
    outgrows the heap. Local mode uses one state store partition per core instead of 200.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
