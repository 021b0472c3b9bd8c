"""Lookup joins structured so that Spark's skew join optimisation can split a hot key."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.workspace import materialize

# A table within both limits uses tens of megabytes on each executor.
_MAX_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    No broadcast is forced: Spark broadcasts the table only if its size is under the session's
    threshold. Above it, adaptive query execution splits a skewed partition of ``df``, but only
    if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. A table that was just deduplicated or grouped by the key would prevent that, so
    the join also matches on a hash of the key, which forces a separate shuffle.

    ``where`` is an additional join condition that can reference columns from both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table_keys = [f"_table_{key}" for key in keys]
    # Vary the seed so that successive lookups on the same key do not share a shuffle either.
    seed = zlib.crc32(repr((table.columns, how)).encode())
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (keys, table_keys)
    )
    hashes = [
        f"xxhash64({seed}, {', '.join(names)})" for names in (left_keys, right_keys)
    ]
    keys_match = F.expr(
        " AND ".join(f"{a} = {b}" for a, b in [hashes, *zip(left_keys, right_keys)])
    )
    renamed = table.withColumnsRenamed(dict(zip(keys, table_keys)))
    condition = keys_match if where is None else keys_match & where
    return df.join(renamed, condition, how).drop(*table_keys)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise a narrow table, measure it, and add a broadcast hint only if it is small.

    Spark learns the size of a derived table only after it has begun to shuffle the other side of
    the join. If that side is a plain scan, measuring first avoids its only shuffle. A large table
    gets a sort-merge join hint, since Spark might otherwise broadcast it based on a size estimate.
    """
    materialized = materialize(table)
    row_string = F.struct("*").cast("string")
    num_rows, num_bytes = materialized.agg(
        F.count("*"), F.sum(F.octet_length(row_string))
    ).first()
    is_small = (
        num_rows <= _MAX_BROADCAST_ROWS and (num_bytes or 0) <= _MAX_BROADCAST_BYTES
    )
    return F.broadcast(materialized) if is_small else materialized.hint("merge")
