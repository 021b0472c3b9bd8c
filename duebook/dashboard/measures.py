"""Dashboard measure definitions.

Each measure is a formula over additive aggregates of one fact table. Only those aggregates are
rolled up, so ratios and averages stay correct for any grouping and its subtotals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.aging import aging_rank, days_overdue, is_overdue, is_unpaid
from duebook.functions.money import null_to_zero, ratio, total

# Outstanding amount per aging bucket, in bucket order.
AGING_BUCKET_MEASURES = (
    "not_due_usd",
    "days_1_to_30_usd",
    "days_31_to_60_usd",
    "days_61_to_90_usd",
    "days_over_90_usd",
)


class Fact(Enum):
    """The fact table that a measure aggregates."""

    INVOICES = auto()
    PAYMENTS = auto()
    DUPLICATE_PAIRS = auto()
    MATCH_EXCEPTIONS = auto()


def build_aggregates(fact: Fact, as_of: date) -> dict[str, Column]:
    """Return a fact's aggregate expressions. Spark prunes those that no requested measure uses."""
    match fact:
        case Fact.INVOICES:
            bucket_rank = aging_rank(days_overdue(as_of))
            return {
                "invoice_count": F.count("*"),
                "total_invoiced_usd": total("amount_usd"),
                "total_outstanding_usd": total("amount_usd", is_unpaid()),
                "total_overdue_usd": total("amount_usd", is_overdue(as_of)),
                "overdue_invoice_count": F.count_if(is_overdue(as_of)),
            } | {
                name: total("amount_usd", is_unpaid() & (bucket_rank == rank))
                for rank, name in enumerate(AGING_BUCKET_MEASURES, start=1)
            }
        case Fact.PAYMENTS:
            months_ago = F.col("months_ago")
            days_to_pay = F.when(months_ago == 0, F.col("days_to_pay"))
            return {
                "payment_count": F.count_if(months_ago == 0),
                "total_paid_usd": total("amount_paid_usd", months_ago == 0),
                "paid_prior_month_usd": total("amount_paid_usd", months_ago == 1),
                "paid_last_year_usd": total("amount_paid_usd", months_ago == 12),
                "days_to_pay": F.sum(days_to_pay),
                "timed_payments": F.count(days_to_pay),
            }
        case Fact.DUPLICATE_PAIRS:
            return {
                "duplicate_pairs": F.sum("pairs"),
                "duplicate_exposure_usd": total(F.col("pairs") * F.col("amount_usd")),
            }
        case Fact.MATCH_EXCEPTIONS:
            return {"match_exceptions": F.count("*")}


@dataclass(frozen=True)
class Measure:
    """A metric on one fact table, computed from the output of :func:`build_aggregates`."""

    name: str
    fact: Fact
    formula: Callable[[], Column]


def _sum_measure(name: str, fact: Fact) -> Measure:
    """Build a measure from the named sum; null if there are no rows."""
    return Measure(name, fact, lambda: F.col(name))


def _count_measure(name: str, fact: Fact) -> Measure:
    """Build a measure from the named count; 0 if there are no rows."""
    return Measure(name, fact, lambda: null_to_zero(name))


def _ratio_measure(name: str, fact: Fact, numerator: str, denominator: str) -> Measure:
    """Build a ratio of two aggregates; null if either is null or the denominator is 0."""
    return Measure(name, fact, lambda: ratio(numerator, denominator))


def _month_over_month() -> Column:
    prior = F.col("paid_prior_month_usd")
    return ratio(null_to_zero("total_paid_usd") - prior, prior)


_HEADLINE = (
    _count_measure("invoice_count", Fact.INVOICES),
    _sum_measure("total_invoiced_usd", Fact.INVOICES),
    _sum_measure("total_outstanding_usd", Fact.INVOICES),
    _sum_measure("total_overdue_usd", Fact.INVOICES),
    _count_measure("overdue_invoice_count", Fact.INVOICES),
    _ratio_measure(
        "overdue_ratio", Fact.INVOICES, "total_overdue_usd", "total_outstanding_usd"
    ),
    _ratio_measure(
        "cumulative_spend_ratio", Fact.INVOICES, "spend_at_or_above", "selected_spend"
    ),
    _sum_measure("total_paid_usd", Fact.PAYMENTS),
    _ratio_measure("avg_dpo_days", Fact.PAYMENTS, "days_to_pay", "timed_payments"),
    _sum_measure("paid_last_year_usd", Fact.PAYMENTS),
    Measure("paid_mom_ratio", Fact.PAYMENTS, _month_over_month),
    _count_measure("duplicate_pairs", Fact.DUPLICATE_PAIRS),
    _sum_measure("duplicate_exposure_usd", Fact.DUPLICATE_PAIRS),
    _count_measure("match_exceptions", Fact.MATCH_EXCEPTIONS),
)
_SUPPORTING = (
    *[_sum_measure(bucket, Fact.INVOICES) for bucket in AGING_BUCKET_MEASURES],
    _count_measure("payment_count", Fact.PAYMENTS),
    _sum_measure("paid_prior_month_usd", Fact.PAYMENTS),
)

HEADLINE_MEASURES = tuple(measure.name for measure in _HEADLINE)
MEASURES = {measure.name: measure for measure in (*_HEADLINE, *_SUPPORTING)}

# Measures that depend on payments from a prior period.
LOOKBACK_MEASURES = frozenset(
    {"paid_prior_month_usd", "paid_last_year_usd", "paid_mom_ratio"}
)
