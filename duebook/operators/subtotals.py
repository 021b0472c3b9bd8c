"""Subtotal and grand total rows for additive measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.sets import union_by_name


def add_up(figures: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Group by ``labels`` and sum every other column, preserving its data type."""
    measures = [field for field in figures.schema if field.name not in labels]
    return figures.groupBy(*labels).agg(
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
    )


def with_subtotals(figures: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add 'All' subtotals for every combination of ``labels``, always including a grand total."""
    for label in labels:
        group_values = F.array(F.col(label).cast("string"), F.lit("All"))
        figures = figures.withColumn(label, F.explode(group_values))
    grand_total = _empty_total_row(figures, **dict.fromkeys(labels, "All"))
    return add_up(union_by_name([figures, grand_total]), labels)


def with_total_row(figures: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add a 'Total' row. ``is_total`` distinguishes it from any real group with that name."""
    exploded = figures.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            label: F.when(F.col("is_total"), "Total").otherwise(F.col(label))
            for label in labels
        }
    )
    grand_total = _empty_total_row(
        figures, is_total=True, **dict.fromkeys(labels, "Total")
    )
    return add_up(union_by_name([exploded, grand_total]), ["is_total", *labels])


def _empty_total_row(df: DataFrame, **labels: object) -> DataFrame:
    """Build a labels-only row, since ``cube`` and ``rollup`` return no total for empty input."""
    return df.sparkSession.range(0, 1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in labels.items()]
    )
