"""Auditing date ranges that may overlap, leave gaps or end before they start.

Ranges are never joined to each other or to the rows they cover. They are converted to dated events
and processed in one sweep-line pass per key, so the cost stays linear even for a hot key.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import null_to_zero
from duebook.operators.history import END, START
from duebook.operators.joins import lookup_join
from duebook.operators.sets import union_by_name

# Bits needed for the ordinal of any date from year 1 to year 9999.
_DAY_BITS = 22


def is_reversed() -> Column:
    """Return whether a range ends before it starts."""
    return F.col(END) < F.col(START)


def _day_number(date_col: str) -> Column:
    return F.unix_date(date_col) + date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class EffectiveDateRanges:
    """Rows with effective dates, grouped by ``key`` and identified by the integer ``row_id``."""

    rows: DataFrame
    key: str
    row_id: str

    def broken_links(self) -> DataFrame:
        """Count, per key, the consecutive pairs of ranges (by start, id) that are not contiguous."""
        day_after = F.unix_date(END) + 1
        starts = self.rows.groupBy(self.key, F.unix_date(START).alias("start")).agg(
            F.count_if(day_after != F.unix_date(START)).alias("misfits"),
            F.max_by(day_after, self.row_id).alias("expected"),
        )
        expected = F.col("expected")
        # Of the ranges sharing a start date, all but the last are followed by one with that date.
        same_start_breaks = F.col("misfits") - (expected != F.col("start")).cast("int")
        next_start = F.lead("start").over(Window.partitionBy(self.key).orderBy("start"))
        next_start_break = null_to_zero((expected != next_start).cast("int"))
        return (
            starts.withColumn("broken", same_start_breaks + next_start_break)
            .groupBy(self.key)
            .agg(F.sum("broken").alias("broken_links"))
        )

    def overlapping_pairs(self) -> DataFrame:
        """Count, per key, the pairs of ranges in which each starts on or before the other's end.

        Two reversed ranges never satisfy this, so keys with only reversed ranges get no row.
        """
        return (
            union_by_name(
                [
                    self._overlaps_of_proper_ranges(),
                    self._overlaps_with_reversed_ranges(),
                ]
            )
            .groupBy(self.key)
            .agg(F.sum("pairs").alias("overlapping_pairs"))
        )

    def cover(self, probes: DataFrame, date_col: str) -> DataFrame:
        """Compute range coverage for each distinct key and date in ``probes``.

        ``matches`` counts the ranges containing the date, and ``range_id`` identifies the range if
        there is exactly one. ``asof_id`` is the as-of match: the range with the latest start on or
        before the date, regardless of its end, with ties going to the higher id.
        """
        row_id = F.col(self.row_id)
        events = union_by_name(
            [
                self._boundaries(),
                self.rows.select(
                    self.key, F.unix_date(START).alias("day"), row_id.alias("begun")
                ),
                probes.select(
                    self.key,
                    F.unix_date(date_col).alias("day"),
                    F.lit(True).alias("probed"),
                ),
            ]
        )
        daily_events = events.groupBy(self.key, "day").agg(
            F.sum("step").alias("step"),
            F.bit_xor(row_id).alias("toggled"),
            F.max("begun").alias("begun"),
            F.bool_or("probed").alias("probed"),
        )
        window = Window.partitionBy(self.key).orderBy("day")
        match_count = null_to_zero(F.sum("step").over(window))
        return (
            daily_events.select(
                self.key,
                F.date_from_unix_date("day").alias(date_col),
                match_count.alias("matches"),
                # Ids of ended ranges cancel out under XOR, leaving the id of the active range.
                F.when(match_count == 1, F.bit_xor("toggled").over(window)).alias(
                    "range_id"
                ),
                F.last("begun", ignorenulls=True).over(window).alias("asof_id"),
                "probed",
            )
            .filter("probed")
            .drop("probed")
        )

    def _boundaries(self) -> DataFrame:
        """Emit +1 on the start date of each non-reversed range, and -1 on the day after its end."""
        events = F.array(
            F.struct(F.unix_date(START).alias("day"), F.lit(1).alias("step")),
            F.struct((F.unix_date(END) + 1).alias("day"), F.lit(-1).alias("step")),
        )
        return self.rows.filter(~is_reversed()).select(
            self.key, self.row_id, F.inline(events)
        )

    def _overlaps_of_proper_ranges(self) -> DataFrame:
        """Count each range's overlaps with ranges that start the same day or are still active."""
        daily_events = (
            self._boundaries()
            .groupBy(self.key, "day")
            .agg(
                F.sum("step").alias("step"),
                F.count_if(F.col("step") > 0).alias("opening"),
            )
        )
        num_starts = F.col("opening")
        num_active = (
            F.sum("step").over(Window.partitionBy(self.key).orderBy("day")) - num_starts
        )
        pairs = F.shiftright(num_starts * (num_starts - 1), 1) + num_starts * num_active
        return daily_events.select(self.key, pairs.alias("pairs"))

    def _overlaps_with_reversed_ranges(self) -> DataFrame:
        """Count overlaps between reversed ranges and the valid ranges that span both their dates.

        A sweep can test only one of the two bounds. The other becomes an equality: a < b if and
        only if, at some bit, a has 0 where b has 1 and all higher bits agree. Each range is
        therefore exploded into these bit prefixes, and the sweep is partitioned by prefix.
        """
        affected_keys = self.rows.filter(is_reversed()).select(self.key).distinct()
        reversed_flag = F.col("backwards")
        exploded = (
            lookup_join(self.rows, affected_keys, self.key, "left_semi")
            .withColumn("backwards", is_reversed())
            .select(
                self.key,
                reversed_flag,
                F.when(reversed_flag, _day_number(END) + 1)
                .otherwise(_day_number(START))
                .alias("low"),
                F.greatest(START, END).alias("high"),
                F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS - 1))).alias("bit"),
            )
            .filter((F.getbit("low", "bit") == 1) == reversed_flag)
            .withColumn("prefix", F.expr("shiftright(low, bit + 1)"))
        )
        daily_counts = exploded.groupBy(self.key, "bit", "prefix", "high").agg(
            F.count_if(reversed_flag).alias("reversed"),
            F.count_if(~reversed_flag).alias("proper"),
        )
        desc_window = Window.partitionBy(self.key, "bit", "prefix").orderBy(
            F.desc("high")
        )
        pairs = F.col("reversed") * F.sum("proper").over(desc_window)
        return daily_counts.select(self.key, pairs.alias("pairs"))
