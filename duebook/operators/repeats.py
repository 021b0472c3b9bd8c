"""Isolate the few rows with duplicate keys without shuffling the many with unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName
from duebook.operators.joins import is_broadcast_enabled

# A full bitmap of this many 64-bit words uses tens of megabytes on each executor.
_BITMAP_WORDS = 1 << 20


def split_by_key_frequency(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    num_words: int = _BITMAP_WORDS,
    most: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is guaranteed to occur at most ``most`` times, and the rest.

    Only key hashes are shuffled and counted. Each hash above the threshold sets one bit in a
    broadcast bitmap, which has at most ``num_words`` rows regardless of table size. A bit
    collision sends a rare key to the second DataFrame. These false positives are uncommon up to
    a few million frequent keys; far beyond that, the bitmap saturates and the first is empty.
    """
    hashed, bitmap, in_bitmap = _build_duplicate_bitmap(df, keys, num_words, most)
    rare, frequent = (
        hashed.join(bitmap, in_bitmap, how).drop("_hash") for how in ("anti", "semi")
    )
    return rare, frequent


def flag_possible_duplicates(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``may_repeat``, false where :func:`split_by_key_frequency` finds the key unique."""
    hashed, bitmap, in_bitmap = _build_duplicate_bitmap(df, keys, _BITMAP_WORDS, most=1)
    flagged = hashed.join(bitmap, in_bitmap, "left").withColumn(
        "may_repeat", F.isnotnull("_word")
    )
    return flagged.drop("_hash", *bitmap.columns)


def _build_duplicate_bitmap(
    df: DataFrame, keys: Sequence[ColumnOrName], num_words: int, most: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the hashed rows, a bitmap of keys with over ``most`` rows, and the join condition."""
    word_index = F.pmod("_hash", F.lit(num_words))
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(_hash, 58)))")
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    bitmap = (
        hashed.groupBy("_hash")
        .count()
        .filter(F.col("count") > most)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    in_bitmap = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    if is_broadcast_enabled(df.sparkSession):
        bitmap = F.broadcast(bitmap)
    return hashed, bitmap, in_bitmap
