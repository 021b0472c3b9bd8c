"""Type 2 slowly changing dimensions: one row per member version, each valid for a date range."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions import any_of, built_once
from duebook.functions.money import null_to_zero
from duebook.operators.joins import lookup_join
from duebook.policy import OPEN_END

START = "effective_start_date"
END = "effective_end_date"

# Surrogate keys come from 2 ** 20 independent counters, selected by a hash of the business key.
_COUNTER_BITS = 20


def stored_column(column: str) -> Column:
    """Return a column of the stored version in the result of :meth:`Type2Dimension.compare`."""
    return F.col(f"stored_{column}")


@dataclass(frozen=True)
class Type2Dimension:
    """Builds SCD Type 2 history from snapshots with one row per ``business_key``.

    A member's first version starts on its ``created_on`` date. A change in a ``tracked`` column
    starts a new version on ``changed_on``. Start and end dates are inclusive.
    """

    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    created_on: str
    changed_on: str

    def initial(self, snapshot: DataFrame) -> DataFrame:
        """Create version 1 of every member that has a creation date."""
        valid_df = snapshot.filter(F.isnotnull(self.created_on))
        return self._with_keys(
            valid_df.withColumns(self._opened(F.col(self.created_on), F.lit(1)))
        )

    def compare(self, dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Preview a merge by joining each snapshot row to the member's current version.

        Adds ``change_type`` (NEW, CHANGED or UNCHANGED), ``new_start_date`` and ``will_apply``. A
        change is rejected if it has no date or would not start after the current version starts.
        """
        return self._classify(dimension.filter("is_current"), snapshot, "left")

    def merge(self, dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Merge the snapshot and return the full updated dimension. The merge is idempotent.

        A single join yields both the expired and the new version of a changed member.
        """
        versions = (
            self._classify(dimension, snapshot, "full")
            .selectExpr("*", "explode(array(false, true)) AS _opens")
            .filter(f"if(_opens, will_apply, stored_{START} IS NOT NULL)")
            .select(self._kept_or_opened(*dimension.columns))
        )
        return self._with_keys(versions)

    def at(
        self,
        df: DataFrame,
        dimension: DataFrame,
        date_col: str,
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Add ``columns`` ({new name: dimension column}) from the version valid on ``date_col``.

        They are null for a row whose member has no such version.
        """
        versions = self._select(dimension, {"_start": START, "_end": END, **columns})
        is_effective = F.col(date_col).between(F.col("_start"), F.col("_end"))
        joined = lookup_join(
            df.drop(*columns), versions, self.business_key, where=is_effective
        )
        return joined.drop("_start", "_end")

    def today(
        self, df: DataFrame, dimension: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """Like :meth:`at`, but use each member's current version."""
        return lookup_join(
            df, self._select(dimension.filter("is_current"), columns), self.business_key
        )

    def _select(self, dimension: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        return dimension.select(self.business_key, *columns.values()).toDF(
            self.business_key, *columns
        )

    def _opened(self, start: Column, version_number: Column) -> dict[str, Column]:
        return {
            self.surrogate_key: F.lit(None).cast("bigint"),
            "version_number": version_number,
            START: start,
            END: F.lit(OPEN_END),
            "is_current": F.lit(True),
        }

    def _classify(
        self, dimension: DataFrame, snapshot: DataFrame, how: str
    ) -> DataFrame:
        stored_df = dimension.toDF(
            *[f"stored_{column}" for column in dimension.columns]
        )
        join_condition = F.col(self.business_key) == stored_column(self.business_key)
        return snapshot.join(stored_df, join_condition, how).withColumns(
            self._verdict()
        )

    @built_once
    def _verdict(self) -> dict[str, Column]:
        is_new = stored_column(START).isNull()
        is_changed = any_of(
            ~F.col(column).eqNullSafe(stored_column(column)) for column in self.tracked
        )
        start = F.when(is_new, F.col(self.created_on)).when(
            is_changed, F.col(self.changed_on)
        )
        starts_after_current = stored_column("is_current") & (
            start > stored_column(START)
        )
        return {
            "change_type": F.when(is_new, "NEW")
            .when(is_changed, "CHANGED")
            .otherwise("UNCHANGED"),
            "new_start_date": start,
            "will_apply": start.isNotNull() & (is_new | starts_after_current),
        }

    @built_once
    def _kept_or_opened(self, *columns: str) -> list[Column]:
        """Select the new version's columns if ``_opens`` is true, else the stored version's."""
        will_apply = F.col("will_apply")
        start = F.col("new_start_date")
        is_insert = F.col("_opens")
        existing = {column: stored_column(column) for column in columns} | {
            END: F.when(will_apply, F.date_sub(start, 1)).otherwise(stored_column(END)),
            "is_current": stored_column("is_current") & ~will_apply,
        }
        new = {column: F.col(column) for column in columns}
        new |= self._opened(start, null_to_zero(stored_column("version_number")) + 1)
        return [
            F.when(is_insert, new[name]).otherwise(existing[name]).alias(name)
            for name in columns
        ]

    def _with_keys(self, versions: DataFrame) -> DataFrame:
        """Assign a surrogate key to each version that lacks one, using its counter's next value.

        A key is that value with the counter id in the low bits. Unlike a hash it cannot collide,
        unlike a single sequence it needs no global ordering, and it is deterministic.
        """
        counter, key = self._counter_and_key()
        with_counter = versions.withColumn("_counter", counter)
        return with_counter.withColumn(self.surrogate_key, key).drop("_counter")

    @built_once
    def _counter_and_key(self) -> tuple[Column, Column]:
        key = F.col(self.surrogate_key)
        counter = F.pmod(
            F.coalesce(key, F.xxhash64(self.business_key)), F.lit(1 << _COUNTER_BITS)
        )
        window = (
            Window.partitionBy("_counter")
            .orderBy(key.asc_nulls_last(), self.business_key)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        last_used = null_to_zero(F.shiftright(F.max(key).over(window), _COUNTER_BITS))
        next_value = last_used + F.count_if(key.isNull()).over(window)
        return counter, F.coalesce(
            key, F.shiftleft(next_value, _COUNTER_BITS) + F.col("_counter")
        )
