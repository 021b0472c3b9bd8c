"""Evaluate dashboard measures for any grouping and slicer selection.

A slicer or group-by attribute applies only to the facts it is related to. Calendar attributes and
vendor attributes (as of each document's date) apply to all four facts: a duplicate pair takes them
from its first invoice, and a match exception from its purchase order. Account attributes apply to
invoices and, through them, to payments and duplicate pairs. Status and aging apply to invoices only.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.dashboard.measures import (
    LOOKBACK_MEASURES,
    MEASURES,
    Fact,
    build_aggregates,
)
from duebook.functions.aging import aging_label, aging_rank, days_overdue, is_unpaid
from duebook.functions.dates import month_start
from duebook.functions.text import null_to_unknown
from duebook.layers.books import Books
from duebook.layers.dimensions import CALENDAR_COLUMNS, with_account, with_as_of_version
from duebook.layers.facts import build_settlements
from duebook.operators.joins import lookup_join
from duebook.operators.running import with_running_totals, with_group_total
from duebook.operators.sets import union_by_name
from duebook.operators.subtotals import add_up, with_subtotals
from duebook.policy import AS_OF
from duebook.reports.duplicates import DUPLICATE_RULE, RULE_COLUMNS
from duebook.reports.matching import exception_orders
from duebook.sources.workspace import materialize

NOT_OUTSTANDING = "Not outstanding"

_VERSION_ATTRIBUTES = ("vendor_name", "category", "region", "payment_terms")
_VENDOR_ATTRIBUTES = ("vendor_id", *_VERSION_ATTRIBUTES)
_DATE_ATTRIBUTES = {**CALENDAR_COLUMNS, "month_start": month_start}
_ACCOUNT_ATTRIBUTES = ("account_name", "cost_center", "department")
_INVOICE_ATTRIBUTES = ("status", "aging_bucket")

ATTRIBUTES = (
    *_VENDOR_ATTRIBUTES,
    *_DATE_ATTRIBUTES,
    *_ACCOUNT_ATTRIBUTES,
    *_INVOICE_ATTRIBUTES,
)

_ATTRIBUTES_BY_FACT = {
    Fact.INVOICES: ATTRIBUTES,
    Fact.PAYMENTS: (*_VENDOR_ATTRIBUTES, *_DATE_ATTRIBUTES, *_ACCOUNT_ATTRIBUTES),
    Fact.DUPLICATE_PAIRS: (
        *_VENDOR_ATTRIBUTES,
        *_DATE_ATTRIBUTES,
        *_ACCOUNT_ATTRIBUTES,
    ),
    Fact.MATCH_EXCEPTIONS: (*_VENDOR_ATTRIBUTES, *_DATE_ATTRIBUTES),
}


@dataclass(frozen=True)
class Selection:
    """Filters selected in the dashboard slicers.

    ``days`` is an inclusive date range, ``values`` maps each attribute to its selected values, and
    ``date_role`` is the date column that links invoices to the calendar.
    """

    days: tuple[date, date] | None = None
    values: Mapping[str, Collection] = field(default_factory=dict)
    date_role: Literal["invoice_date", "due_date"] = "invoice_date"


@dataclass(frozen=True)
class Dashboard:
    """Evaluates measures over the books for a slicer selection and as-of date.

    Prior-period payment measures are limited to the ``look_back`` date range.
    """

    books: Books
    selection: Selection = Selection()
    as_of: date = AS_OF
    look_back: tuple[date, date] = (date.min, date.max)

    def evaluate(
        self, measures: Collection[str], by: Sequence[str] = (), subtotals: bool = False
    ) -> DataFrame:
        """Return one row per combination of the ``by`` attributes, with one column per measure.

        A measure repeats across the values of any attribute unrelated to its fact.
        ``cumulative_spend_ratio`` accumulates over the vendor attributes, partitioned by the
        others. ``subtotals`` adds rows with 'All' in place of each rolled-up attribute.
        """
        self._check(measures, by, subtotals)
        dfs_by_grain = defaultdict(list)
        facts = list(dict.fromkeys(MEASURES[name].fact for name in measures))
        if not any(set(by) <= set(_ATTRIBUTES_BY_FACT[fact]) for fact in facts):
            # Invoices have every attribute, so they can supply the rows at the requested grain.
            facts.append(Fact.INVOICES)
        for fact in facts:
            grain = tuple(
                attribute for attribute in by if attribute in _ATTRIBUTES_BY_FACT[fact]
            )
            aggregates = [
                expr.alias(name)
                for name, expr in build_aggregates(fact, self.as_of).items()
            ]
            fact_df = self._selected_rows(fact, grain, measures)
            dfs_by_grain[grain].append(fact_df.groupBy(*grain).agg(*aggregates))

        combine = with_subtotals if subtotals else add_up
        result = combine(union_by_name(dfs_by_grain.pop(tuple(by))), by)
        for grain in sorted(dfs_by_grain, key=len, reverse=True):
            result = _join_coarser_grain(
                result, combine(union_by_name(dfs_by_grain[grain]), grain), grain
            )
        if "cumulative_spend_ratio" in measures:
            result = _with_pareto_sums(
                result, [a for a in by if a not in _VENDOR_ATTRIBUTES]
            )
        return result.select(
            *by, *[MEASURES[name].formula().alias(name) for name in measures]
        )

    def _check(
        self, measures: Collection[str], by: Sequence[str], subtotals: bool
    ) -> None:
        attributes = {*by, *self.selection.values}
        unknown = set(measures).difference(MEASURES) | attributes.difference(ATTRIBUTES)
        if unknown:
            raise ValueError(f"unknown measures or attributes: {sorted(unknown)}")
        if subtotals and "cumulative_spend_ratio" in measures:
            raise ValueError("cumulative_spend_ratio has no subtotals")

    def _selected_rows(
        self, fact: Fact, grain: Sequence[str], measures: Collection[str]
    ) -> DataFrame:
        """Return the fact rows that match the slicer filters, joining only the required dimensions."""
        filters = {
            attribute: values
            for attribute, values in self.selection.values.items()
            if attribute in _ATTRIBUTES_BY_FACT[fact]
        }
        attributes = list(dict.fromkeys([*grain, *filters]))
        df = self._rows(fact, attributes, measures)
        if self.selection.days:
            df = df.filter(F.col("calendar_day").between(*self.selection.days))
        if version_cols := [name for name in attributes if name in _VERSION_ATTRIBUTES]:
            date_col = "po_date" if fact is Fact.MATCH_EXCEPTIONS else "invoice_date"
            df = with_as_of_version(df, self.books.versions, date_col, *version_cols)
        if account_cols := [name for name in attributes if name in _ACCOUNT_ATTRIBUTES]:
            df = with_account(df, self.books.accounts, *account_cols)
        for name in attributes:
            if name in _DATE_ATTRIBUTES:
                df = df.withColumn(name, _DATE_ATTRIBUTES[name](F.col("calendar_day")))
            elif name in _VENDOR_ATTRIBUTES:
                df = df.withColumn(name, null_to_unknown(name))
        for attribute, values in filters.items():
            df = df.filter(F.col(attribute).isin(list(values)))
        return df

    def _rows(
        self, fact: Fact, attributes: Collection[str], measures: Collection[str]
    ) -> DataFrame:
        books = self.books
        date_range = self.selection.days
        account_keys = (
            ["gl_account_id"] if set(attributes) & set(_ACCOUNT_ATTRIBUTES) else []
        )
        match fact:
            case Fact.INVOICES:
                bucket = aging_label(aging_rank(days_overdue(self.as_of)))
                can_prefilter = (
                    date_range and self.selection.date_role == "invoice_date"
                )
                invoices = (
                    books.between("raw_invoices", *date_range)
                    if can_prefilter
                    else books.invoices
                )
                return invoices.withColumns(
                    {
                        "calendar_day": F.col(self.selection.date_role),
                        "aging_bucket": F.when(is_unpaid(), bucket).otherwise(
                            NOT_OUTSTANDING
                        ),
                    }
                )
            case Fact.PAYMENTS:
                lookback = (
                    None if LOOKBACK_MEASURES.isdisjoint(measures) else self.look_back
                )
                can_prefilter = date_range and not lookback
                payments = (
                    books.between("raw_payments", *date_range)
                    if can_prefilter
                    else books.payments
                )
                if (
                    "avg_dpo_days" in measures
                    or account_keys
                    or set(attributes) & set(_VENDOR_ATTRIBUTES)
                ):
                    payments = build_settlements(
                        payments, books.invoices, *account_keys, how="left"
                    )
                else:
                    payments = payments.withColumn(
                        "days_to_pay", F.lit(None).cast("int")
                    )
                return _expand_lookback_dates(payments, lookback)
            case Fact.DUPLICATE_PAIRS:
                candidates = books.invoices.select(
                    *RULE_COLUMNS, "amount_usd", *account_keys
                )
                pair_counts = DUPLICATE_RULE.higher_partner_counts(candidates)
                return pair_counts.withColumn("calendar_day", F.col("invoice_date"))
            case Fact.MATCH_EXCEPTIONS:
                orders = exception_orders(books.orders, books.invoices)
                return orders.withColumn("calendar_day", F.col("po_date"))


def _expand_lookback_dates(
    payments: DataFrame, lookback: tuple[date, date] | None
) -> DataFrame:
    """Set ``calendar_day`` to the payment date, adding rows 1 and 12 months later for lookbacks."""
    if lookback is None:
        return payments.withColumns(
            {"months_ago": F.lit(0), "calendar_day": F.col("payment_date")}
        )
    start, end = (F.lit(day.isoformat()).cast("date") for day in lookback)
    in_range = (F.col("payment_date") >= start) & (F.col("calendar_day") <= end)
    return (
        payments.withColumn("months_ago", F.explode(F.lit([0, 1, 12])))
        .withColumn("calendar_day", F.add_months("payment_date", "months_ago"))
        .filter((F.col("months_ago") == 0) | in_range)
    )


def _join_coarser_grain(
    fine_df: DataFrame, coarse_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    if grain:
        return fine_df.join(coarse_df, list(grain), "full")
    scalar_subquery = coarse_df.select(F.struct(*coarse_df.columns)).scalar()
    return fine_df.withColumn("_coarse", scalar_subquery).select(
        *fine_df.columns, "_coarse.*"
    )


def _with_pareto_sums(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add cumulative spend (highest-spend vendor groups first) and total spend per partition.

    Ties are aggregated first so that groups with equal spend get the same cumulative value.
    """
    df = materialize(df)
    keys = [*partition_cols, "total_invoiced_usd"]
    spend_levels = df.groupBy(*keys).agg(
        F.sum("total_invoiced_usd").alias("level_spend")
    )
    running_totals = with_running_totals(
        spend_levels,
        [F.desc("total_invoiced_usd")],
        {"spend_at_or_above": "level_spend"},
        partition_cols,
    )
    return lookup_join(
        df,
        with_group_total(
            running_totals, "selected_spend", "level_spend", partition_cols
        ),
        keys,
    )
