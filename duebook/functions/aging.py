"""Invoice aging expressions based on the ``status`` and ``due_date`` columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aging buckets in report order, each mapped to its inclusive upper bound in days overdue.
AGING_BUCKETS = {
    "Not Due": 0,
    "0-30 Days": 30,
    "31-60 Days": 60,
    "61-90 Days": 90,
    "90+ Days": None,
}


def is_unpaid() -> Column:
    """Return whether the invoice status is 'Unpaid', regardless of any payment records."""
    return F.col("status") == "Unpaid"


def is_overdue(as_of: date) -> Column:
    """Return whether the invoice is unpaid and due strictly before ``as_of``."""
    return is_unpaid() & (F.col("due_date") < as_of)


def days_overdue(as_of: date | Column) -> Column:
    """Return the days from ``due_date`` to ``as_of``; negative if the invoice is not yet due."""
    return F.datediff(F.lit(as_of), "due_date")


def aging_rank(days: Column) -> Column:
    """Return the 1-based aging bucket rank for a number of days overdue."""
    upper_bounds = [bound for bound in AGING_BUCKETS.values() if bound is not None]
    return sum(((days > bound).cast("int") for bound in upper_bounds), F.lit(1))


def aging_label(rank: Column) -> Column:
    """Return the aging bucket label for a 1-based rank."""
    return F.elt(rank, *map(F.lit, AGING_BUCKETS))
