"""Deduplicating rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``.

    Spark turns the rank filter into a limit that also runs before the shuffle, so each task
    shuffles at most one row per key, however skewed the keys are.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
