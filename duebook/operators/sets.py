"""Union and comparison of DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName
from duebook.functions.money import null_to_zero


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def checksum(columns: Iterable[ColumnOrName]) -> Column:
    """Return an aggregate that sums 64-bit row hashes, to compare tables without a shuffle."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = [part for column in columns for part in (F.isnull(column), column)]
    return null_to_zero(F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)")))


def compare_row_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each distinct row of two tables with its ``actual_copies`` and ``expected_copies``.

    A single aggregation compares both directions, counting duplicates and treating nulls as equal.
    """
    combined = actual.withColumn("_actual", F.lit(True)).unionByName(
        expected.withColumn("_actual", F.lit(False))
    )
    return combined.groupBy(*actual.columns).agg(
        F.count_if("_actual").alias("actual_copies"),
        F.count_if(~F.col("_actual")).alias("expected_copies"),
    )


def mismatched_row_count() -> Column:
    """Return an aggregate over :func:`compare_row_counts` that counts missing and extra rows."""
    return null_to_zero(F.sum(F.abs(F.col("actual_copies") - F.col("expected_copies"))))
