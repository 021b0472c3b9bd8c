"""Ranks and running totals that avoid moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName
from duebook.functions.money import null_to_zero
from duebook.operators.joins import lookup_join
from duebook.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each entry in ``totals``.

    Totals reset for each ``within`` group, and nulls count as zero. ``order_by`` must be unique
    within a group. Summing the constant 1 gives the row's rank.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes
    a local running total and adds the group's offset from earlier partitions. The partitioned data
    is checkpointed because the range bounds are sampled and must not change on a task retry.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_number"), *within)
        )
    )
    offset_window = (
        Window.partitionBy(*[F.col("_slice")[key] for key in within])
        .orderBy("_slice._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can have started earlier, so each has at most one offset row.
    offsets = (
        partitioned.groupBy("_slice")
        .agg(
            *[F.sum(null_to_zero(value)).alias(name) for name, value in totals.items()]
        )
        .select(
            "_slice", *[F.sum(name).over(offset_window).alias(name) for name in totals]
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy("_slice._number", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(offsets), "_slice", "left").select(
        *df.columns,
        *[
            (
                F.sum(null_to_zero(value)).over(running_window) + null_to_zero(name)
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def with_rank(df: DataFrame, name: str, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global rank starting at 1. ``order_by`` must not produce ties."""
    return with_running_totals(df, order_by, {name: F.lit(1)})


def with_group_total(
    df: DataFrame, name: str, value: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value`` over the row's group, or over all rows, without a window."""
    if not within:
        return df.withColumn(name, df.agg(F.sum(value)).scalar())
    return lookup_join(df, df.groupBy(*within).agg(F.sum(value).alias(name)), within)
