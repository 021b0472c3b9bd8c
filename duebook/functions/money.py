"""Exact decimal arithmetic for monetary amounts, rounding half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName, as_column

MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

_PLAIN_NUMBER = r"^[+-]?\d+(?:\.\d+)?\z"


def parse_amount(raw: ColumnOrName) -> Column:
    """Parse a number and round to cents; null for symbols, separators, exponents or overflow."""
    text = F.trim(raw)
    return F.when(text.rlike(_PLAIN_NUMBER), text).try_cast(MONEY)


def to_usd(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount to USD at the given rate, rounded to cents; null on overflow."""
    return (as_column(amount) * as_column(rate)).try_cast(MONEY)


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amounts in rows matching the optional condition; null if there are none."""
    return F.sum(
        amount if condition is None else F.when(condition, as_column(amount))
    ).cast(TOTAL)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def total_or_zero(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the amounts like :func:`total`, but return zero if there are none."""
    return null_to_zero(total(amount, condition))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double; null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_and_round(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Divide counts or monetary totals, rounding exactly to ``scale``; null if the divisor is zero.

    ``round(a / b)`` rounds twice, first to the scale of the division, so a value just below the
    midpoint can be rounded up. Integer division of the scaled operands avoids this double rounding.
    """
    numerator = as_column(dividend).cast("decimal(28,2)")
    denominator = as_column(divisor).cast(TOTAL)
    scaled_num = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    scaled_den = F.abs(denominator) * 2
    quotient = F.try_divide(
        scaled_num - F.try_mod(scaled_num, scaled_den), scaled_den
    ).cast("decimal(30,0)")
    signed_quotient = F.when((numerator < 0) == (denominator < 0), quotient).otherwise(
        -quotient
    )
    return (signed_quotient * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(25,{scale})"
    )


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Return the ratio as an exactly rounded percentage; null if the denominator is zero."""
    return divide_and_round(as_column(numerator) * 100, denominator, scale)
