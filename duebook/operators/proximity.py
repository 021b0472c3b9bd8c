"""Proximity matching: rows with equal keys and dates within a few days of each other.

These operators first aggregate to one row per key and day. Windows run over the daily aggregates,
so even the largest window partition is bounded by the number of calendar days. Only
:meth:`ProximityRule.pairs` enumerates pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.operators.joins import (
    is_broadcast_enabled,
    broadcast_if_small,
    lookup_join,
)
from duebook.operators.repeats import split_by_key_frequency
from duebook.operators.running import with_running_totals
from duebook.operators.sets import union_by_name

EnrichFn = Callable[[DataFrame], DataFrame]

# Keys with at most this many rows are paired in a single window, without tiling.
_MAX_ROWS_PER_WINDOW = 32


@dataclass(frozen=True)
class ProximityRule:
    """Match rows whose ``keys`` are equal and whose ``day`` values are at most ``days`` apart.

    ``row_id`` uniquely identifies and orders the rows. None of these columns may be null.
    """

    keys: tuple[str, ...]
    day: str
    row_id: str
    days: int
    rows_per_tile: int = 500

    def pairs(
        self,
        df: DataFrame,
        involving: Column | None = None,
        describe: EnrichFn | None = None,
    ) -> DataFrame:
        """Return each matching pair once, as structs ``lower`` and ``higher`` ordered by id.

        With ``involving``, a pair is generated only if at least one row meets that condition.
        ``describe`` enriches the matched rows before pairing, so the pairs need no later join.

        Unmatched rows are dropped before the join. The rest join only to days within range, so
        the work is proportional to the output. High-volume days are salted into tiles, and each
        pair of tiles has its own join key, which distributes a large result across the cluster.

        Without ``involving`` or ``describe``, and with broadcasts enabled, only hot keys use the
        tiled join. Rows of the other keys are shuffled once, regardless of how many match.
        """
        if (
            involving is not None
            or describe
            or not is_broadcast_enabled(df.sparkSession)
        ):
            return self._tiled_pairs(df, involving, describe)
        max_rows = min(self.rows_per_tile, _MAX_ROWS_PER_WINDOW)
        rare_key_df, hot_key_df = split_by_key_frequency(df, self.keys, most=max_rows)
        return union_by_name(
            [self._tiled_pairs(hot_key_df), self._windowed_pairs(rare_key_df)]
        )

    def _windowed_pairs(self, df: DataFrame) -> DataFrame:
        row = F.struct(*df.columns)
        nearby = F.collect_list(row).over(self._reach(after=self.days))
        return (
            df.dropna(subset=[*self.keys, self.day])
            .withColumn("_nearby", nearby)
            .select(row.alias("lower"), F.explode("_nearby").alias("higher"))
            .filter(F.col("lower")[self.row_id] < F.col("higher")[self.row_id])
        )

    def _tiled_pairs(
        self,
        df: DataFrame,
        involving: Column | None = None,
        describe: EnrichFn | None = None,
    ) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce the small input partitions.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tiled = self._seats(
            df, F.lit(True) if involving is None else involving, describe, partitions
        )
        join_keys = [*self.keys, "host_day", "host_tile", "guest_day", "guest_tile"]
        own = ["own_day", "own_tile"]
        other = ["other_day", "other_tile"]
        # The row that satisfies `involving` goes on the left. If both do, the earlier one does.
        left_filter = "other_day >= own_day" if involving is None else "_involved"
        right_filter = "other_day <= own_day OR NOT _involved"
        left_df = tiled.filter(left_filter).select(*self.keys, *own, *other, "row")
        right_df = tiled.filter(right_filter).select(
            *self.keys, *other, *own, "row", "_involved"
        )
        joined = (
            left_df.toDF(*join_keys, "host")
            .repartition(partitions, *join_keys)
            .join(
                right_df.toDF(*join_keys, "guest", "_involved").repartition(
                    partitions, *join_keys
                ),
                join_keys,
            )
        )
        left, right = F.col("host"), F.col("guest")
        in_order = left[self.row_id] < right[self.row_id]
        occurs_once = F.expr("host_day < guest_day OR NOT _involved")
        return joined.filter(
            in_order | (occurs_once & (left[self.row_id] > right[self.row_id]))
        ).select(
            F.when(in_order, left).otherwise(right).alias("lower"),
            F.when(in_order, right).otherwise(left).alias("higher"),
        )

    def pair_counts(self, df: DataFrame) -> DataFrame:
        """Count ``pairs`` per key and day, attributing each pair to the day of its later row."""
        row_count = F.col("_rows")
        prior_count = F.sum(row_count).over(self._reach(after=0)) - row_count
        return self._days(df).select(
            *self.keys,
            self.day,
            (
                F.shiftright(row_count * (row_count - 1), 1) + row_count * prior_count
            ).alias("pairs"),
        )

    def higher_partner_counts(self, df: DataFrame) -> DataFrame:
        """Return rows that have matches with a higher id, with the count of those as ``pairs``.

        Each row is exploded into the group of every non-empty day within range. In its own day's
        group, sorted by descending id, the preceding rows are exactly its higher-id matches.
        """
        exploded = self._with_nearby_days(df, F.lit(True)).select(
            *df.columns, F.explode(F.col("_nearby")[self.day]).alias("_list")
        )
        ranked = with_running_totals(
            exploded,
            [F.desc(self.row_id)],
            {"_place": F.lit(1)},
            within=[*self.keys, "_list"],
        )
        return ranked.filter(
            (F.col("_list") == F.col(self.day)) & (F.col("_place") > 1)
        ).select(*df.columns, (F.col("_place") - 1).alias("pairs"))

    def with_partner_count(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Add ``partners``, the number of matches that each row has in ``among``."""
        join_keys = [*self.keys, self.day]
        combined = union_by_name(
            [
                df.select(*join_keys),
                among.select(*join_keys, F.lit(True).alias("_counts")),
            ]
        )
        match_counts = self._days(combined, F.count("_counts").alias("_others")).select(
            *join_keys,
            F.sum("_others").over(self._reach(after=self.days)).alias("partners"),
        )
        return lookup_join(df, match_counts, join_keys)

    def within_reach(self, df: DataFrame, of: DataFrame) -> DataFrame:
        """Return rows that match at least one row in the smaller DataFrame ``of``."""
        days = F.sequence(
            F.date_sub(self.day, self.days), F.date_add(self.day, self.days)
        )
        lookup_df = of.select(*self.keys, F.explode(days).alias(self.day)).distinct()
        # Spark's size estimate reflects the compressed table, before the explode.
        return lookup_join(
            df, broadcast_if_small(lookup_df), lookup_df.columns, "left_semi"
        )

    def with_lower_partner_flag(self, df: DataFrame) -> DataFrame:
        """Add ``has_lower_partner``, which is true if the row has a match with a lower id."""
        window = self._reach(after=self.days)
        min_ids = (
            self._days(df, F.min(self.row_id).alias("_lowest"))
            .withColumns(
                {
                    "_lowest": F.min("_lowest").over(window),
                    "_rows": F.sum("_rows").over(window),
                }
            )
            .filter("_rows > 1")
            .drop("_rows")
        )
        has_lower_match = F.coalesce(
            F.col("_lowest") < F.col(self.row_id), F.lit(False)
        )
        return lookup_join(df, min_ids, [*self.keys, self.day]).select(
            *df.columns, has_lower_match.alias("has_lower_partner")
        )

    def clusters(self, df: DataFrame, value_col: str) -> DataFrame:
        """Group transitively matching rows into clusters, dropping unmatched rows.

        Adds ``cluster_id`` (the id of the earliest row, with ties broken by lowest id),
        ``cluster_size``, and ``repeated_value`` (the sum of ``value_col`` over the other rows).
        A gap of more than ``days`` starts a new cluster, so no iteration is needed.
        """
        day_window = Window.partitionBy(*self.keys).orderBy(self.day)
        gap = F.datediff(self.day, F.lag(self.day).over(day_window))
        cluster_window = Window.partitionBy(*self.keys, "_chain")
        first_value = F.min_by("_first_value", self.day).over(cluster_window)
        clustered_days = (
            self._days(
                df,
                F.min(self.row_id).alias("_first_id"),
                F.min_by(value_col, self.row_id).alias("_first_value"),
                F.sum(value_col).alias("_value"),
            )
            .withColumn("_breaks", gap > self.days)
            .withColumn("_chain", F.count_if("_breaks").over(day_window))
            .select(
                *self.keys,
                self.day,
                F.min_by("_first_id", self.day)
                .over(cluster_window)
                .alias("cluster_id"),
                F.sum("_rows").over(cluster_window).alias("cluster_size"),
                (F.sum("_value").over(cluster_window) - first_value).alias(
                    "repeated_value"
                ),
            )
            .filter("cluster_size > 1")
        )
        return lookup_join(df, clustered_days, [*self.keys, self.day], "inner")

    def _days(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.groupBy(*self.keys, self.day).agg(
            F.count("*").alias("_rows"), *aggregates
        )

    def _reach(self, after: int) -> WindowSpec:
        day_window = Window.partitionBy(*self.keys).orderBy(F.unix_date(self.day))
        return day_window.rangeBetween(-self.days, after)

    def _seats(
        self,
        df: DataFrame,
        involving: Column,
        describe: EnrichFn | None,
        partitions: int,
    ) -> DataFrame:
        """Assign each candidate row to a tile and replicate it for every tile it must join to."""
        flagged = df.withColumn("_involved", involving)
        candidates = self._with_nearby_days(flagged, F.col("_involved"))
        enriched = candidates if describe is None else describe(candidates)
        added_cols = [
            column for column in enriched.columns if column not in candidates.columns
        ]
        return (
            # Both sides of the self-join reuse this small shuffle, so candidates are computed once.
            enriched.repartition(partitions, self.row_id)
            .select(
                *self.keys,
                "_involved",
                F.struct(*df.columns, *added_cols).alias("row"),
                F.col(self.day).alias("own_day"),
                F.pmod(F.xxhash64(self.row_id), "_tiles").alias("own_tile"),
                F.inline("_nearby").alias("other_day", "other_tiles"),
            )
            .withColumn(
                "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
            )
        )

    def _with_nearby_days(self, df: DataFrame, involving: Column) -> DataFrame:
        """Return candidate rows with the non-empty days within range and their tile counts."""
        window = self._reach(after=self.days)
        candidate_days = (
            self._days(df, F.bool_or(involving).alias("_wanted"))
            .withColumn("_tiles", F.ceil(F.col("_rows") / self.rows_per_tile))
            .withColumn(
                "_keep",
                (F.sum("_rows").over(window) > 1) & F.max("_wanted").over(window),
            )
            .filter("_keep")
            .select(
                *self.keys,
                self.day,
                "_tiles",
                F.collect_list(F.struct(self.day, "_tiles"))
                .over(window)
                .alias("_nearby"),
            )
        )
        return lookup_join(df, candidate_days, [*self.keys, self.day], "inner")
