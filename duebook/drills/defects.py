"""Inject business defects and ingestion noise into clean tables of any size.

Every random choice is derived from a hash of the seed and the row ID, so results are
deterministic across partitionings and retries. Added columns record the injected defects.
No step drops rows: those that are ineligible for a defect pass through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.aging import aging_rank, days_overdue
from duebook.functions.money import MONEY
from duebook.policy import DUPLICATE_WINDOW_DAYS, OPEN_END, TERM_DAYS, VOCABULARIES

# Fraction of paid invoices to reopen in each aging bucket, from not yet due to over 90 days.
_REOPENED_SHARES = (0.2, 0.15, 0.1, 0.05, 0.01)


def make_duplicate_invoices(
    invoices: DataFrame, new_id: Column, offset_days: Column
) -> DataFrame:
    """Copy each invoice with a new ID and later dates, keeping the source ID in ``original_id``."""
    return invoices.withColumns(
        {
            "original_id": F.col("invoice_id"),
            "offset_days": offset_days,
            "invoice_id": new_id,
            "invoice_date": F.date_add("invoice_date", offset_days),
            "due_date": F.date_add("due_date", offset_days),
        }
    )


@dataclass(frozen=True)
class DefectInjector:
    """Seeded defect injector. ``share`` is the probability that an eligible row is affected."""

    seed: int = 0

    def draw(self, salt: str, id_col: str) -> Column:
        """Return a deterministic pseudorandom value in [0, 1), independent per salt and row ID."""
        num_buckets = 1 << 30
        return (
            F.pmod(
                F.xxhash64(F.lit(self.seed), F.lit(salt), id_col), F.lit(num_buckets)
            )
            / num_buckets
        )

    def between(self, salt: str, id_col: str, low: int, high: int | Column) -> Column:
        """Return a deterministic pseudorandom integer from ``low`` to ``high``, inclusive."""
        return F.floor(low + self.draw(salt, id_col) * (high - low + 1)).cast("int")

    def price_variances(self, orders: DataFrame, share: float) -> DataFrame:
        """Set sampled order amounts 7 to 28 percent off ``billed`` and flag them ``is_mispriced``.

        The new amount must be positive and close enough to the original that currency conversion
        does not overflow.
        """
        billed = F.col("billed")
        sign = 2 * self.between("direction", "po_id", 0, 1) - 1
        variance = F.ceil(
            billed * self.between("variance", "po_id", 700, 2800) / 10_000, 2
        )
        new_amount = (billed + sign * variance).try_cast(MONEY)
        fits_precision = (F.col("po_amount_usd") * 3).try_cast(MONEY).isNotNull()
        is_eligible = (
            (billed > 0)
            & (new_amount > 0)
            & (new_amount <= F.col("po_amount") * 2)
            & fits_precision
        )
        is_mispriced = self._picked("mispriced", "po_id", share, is_eligible)
        return _update_and_flag_rows(
            orders, "is_mispriced", is_mispriced, po_amount=new_amount
        )

    def split_invoices(self, invoices: DataFrame, share: float) -> DataFrame:
        """Split sampled invoices into 2 or 3 parts with the same total; the first keeps the ID."""
        part_number = F.col("part")
        num_parts = F.col("parts")
        amount = F.col("amount")
        is_split = self.draw("split", "invoice_id") < share
        num_parts_expr = F.when(
            is_split, self.between("parts", "invoice_id", 2, 3)
        ).otherwise(1)
        base_amount = (amount / num_parts).cast(MONEY)
        part_amount = F.when(part_number < num_parts, base_amount).otherwise(
            amount - base_amount * (num_parts - 1)
        )
        part_id = F.concat_ws("-S", "invoice_id", F.when(part_number > 1, part_number))
        return (
            invoices.withColumn("parts", num_parts_expr)
            .withColumn("part", F.explode(F.sequence(F.lit(1), num_parts)))
            .withColumns({"invoice_id": part_id, "amount": part_amount.cast(MONEY)})
            .drop("part", "parts")
        )

    def non_po_spend(self, invoices: DataFrame, share: float) -> DataFrame:
        """Set ``po_id`` to null on sampled invoices and flag them ``is_off_order``."""
        is_off_order = self._picked(
            "off order", "invoice_id", share, F.isnotnull("po_id")
        )
        return _update_and_flag_rows(
            invoices, "is_off_order", is_off_order, po_id=F.lit(None)
        )

    def near_duplicates(
        self, invoices: DataFrame, share: float, as_of: date
    ) -> DataFrame:
        """Return copies of sampled invoices, dated within the duplicate window, up to ``as_of``."""
        offset_days = self.between("offset", "invoice_id", 1, DUPLICATE_WINDOW_DAYS)
        new_invoice_date, new_due_date = (
            F.date_add(date_col, offset_days)
            for date_col in ("invoice_date", "due_date")
        )
        is_sampled = self._picked(
            "copied",
            "invoice_id",
            share,
            (new_invoice_date <= as_of) & (new_due_date <= OPEN_END),
        )
        return make_duplicate_invoices(
            invoices.filter(is_sampled),
            F.concat("invoice_id", F.lit("-R")),
            offset_days,
        )

    def unpaid_by_band(self, invoices: DataFrame, as_of: date) -> DataFrame:
        """Set sampled paid invoices in each aging bucket to unpaid; flag them ``is_reopened``."""
        share = F.element_at(
            F.lit(list(_REOPENED_SHARES)), aging_rank(days_overdue(as_of))
        )
        is_reopened = self._picked(
            "unpaid", "invoice_id", share, F.col("status") == "Paid"
        )
        return _update_and_flag_rows(
            invoices, "is_reopened", is_reopened, status=F.lit("Unpaid")
        )

    def late_payments(
        self, payments: DataFrame, share: float, as_of: date
    ) -> DataFrame:
        """Delay sampled payments past ``due_date``, up to ``as_of``; flag them ``is_delayed``."""
        delayed_date = F.date_add(
            "due_date", self.between("delay", "payment_id", 1, 110)
        )
        is_eligible = (F.col("payment_date") <= F.col("due_date")) & (
            delayed_date <= as_of
        )
        is_delayed = self._picked("late", "payment_id", share, is_eligible)
        return _update_and_flag_rows(
            payments, "is_delayed", is_delayed, payment_date=delayed_date
        )

    def blanks(
        self, df: DataFrame, id_col: str, column: str, share: float
    ) -> DataFrame:
        """Set ``column`` to null in sampled rows."""
        keep_value = self.draw(f"blank {column}", id_col) >= share
        return df.withColumn(column, F.when(keep_value, F.col(column)))

    def vendor_changes(
        self, vendors: DataFrame, share: float, as_of: date
    ) -> DataFrame:
        """Return a later vendor snapshot; ``is_changed`` rows have new terms or a new category."""

        def pick_different_value(
            column: str, allowed_values: Sequence[str], condition: Column
        ) -> Column:
            alternatives = F.array_except(F.lit(list(allowed_values)), F.array(column))
            replacement = F.get(
                alternatives,
                self.between(column, "vendor_id", 0, len(allowed_values) - 2),
            )
            return F.when(condition, replacement).otherwise(F.col(column))

        is_terms_change = self.draw("kind of change", "vendor_id") < 0.5
        change_date = F.greatest(
            F.date_sub(F.lit(as_of), self.between("changed on", "vendor_id", 30, 500)),
            F.date_add("creation_date", 1),
        )
        return _update_and_flag_rows(
            vendors,
            "is_changed",
            self._picked("changed", "vendor_id", share, F.col("creation_date") < as_of),
            payment_terms=pick_different_value(
                "payment_terms", list(TERM_DAYS), is_terms_change
            ),
            category=pick_different_value(
                "category", VOCABULARIES["category"], ~is_terms_change
            ),
            last_update_date=change_date,
        )

    def new_vendors(self, vendors: DataFrame, share: float) -> DataFrame:
        """Flag sampled vendors with a creation date as ``is_new`` (in the later snapshot only)."""
        has_creation_date = F.isnotnull("creation_date")
        return vendors.withColumn(
            "is_new", self._picked("new", "vendor_id", share, has_creation_date)
        )

    def date_formats(self, df: DataFrame, id_col: str) -> DataFrame:
        """Format all date columns as strings, with one format per row; about 30% are non-ISO."""
        format_selector = self.draw("date format", id_col)
        return df.withColumns(
            {
                column: F.when(
                    format_selector < 0.15, F.date_format(column, "MM/dd/yyyy")
                )
                .when(
                    format_selector < 0.3, F.upper(F.date_format(column, "dd-MMM-yyyy"))
                )
                .otherwise(F.col(column).cast("string"))
                for column, dtype in df.dtypes
                if dtype == "date"
            }
        )

    def text_noise(
        self, df: DataFrame, id_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add case or whitespace noise to about a third of the values, consistently per row ID."""

        def add_noise(column: str) -> Column:
            noise_type = self.between(f"noise {column}", id_col, 1, 12)
            return (
                F.when(noise_type == 1, F.upper(column))
                .when(noise_type == 2, F.lower(column))
                .when(noise_type == 3, F.concat(F.lit("  "), column))
                .when(noise_type == 4, F.concat(column, F.lit("  ")))
                .otherwise(F.col(column))
            )

        return df.withColumns({column: add_noise(column) for column in columns})

    def is_loaded_twice(self, id_col: str, share: float) -> Column:
        """Return whether :meth:`double_loads` duplicates the row."""
        return self.draw("double load", id_col) < share

    def double_loads(self, df: DataFrame, id_col: str, share: float) -> DataFrame:
        """Add exact duplicates of sampled rows to simulate an extract that ran twice."""
        copies = F.array_repeat(
            F.lit(0), self.is_loaded_twice(id_col, share).cast("int") + 1
        )
        return df.withColumn("_copy", F.explode(copies)).drop("_copy")

    def _picked(
        self, salt: str, id_col: str, share: float | Column, is_eligible: Column
    ) -> Column:
        return F.coalesce(is_eligible & (self.draw(salt, id_col) < share), F.lit(False))


def _update_and_flag_rows(
    df: DataFrame, flag_col: str, condition: Column, **values: Column
) -> DataFrame:
    """Apply ``values`` to rows matching ``condition`` and flag those rows in ``flag_col``."""
    updates = {
        column: F.when(condition, value).otherwise(F.col(column))
        for column, value in values.items()
    }
    return df.withColumn(flag_col, condition).withColumns(updates)
