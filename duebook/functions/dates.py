"""Parse the extracts' three date formats and derive calendar and fiscal attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions import ColumnOrName
from duebook.policy import FISCAL_YEAR_FIRST_MONTH

# Supported formats: YYYY-MM-DD, MM/DD/YYYY and DD-MON-YYYY. Year 0000 is rejected.
ISO_DATE = r"^(?!0000)\d\d\d\d-\d\d-\d\d\z"
SLASH_DATE = r"^\d\d/\d\d/(?!0000)\d\d\d\d\z"
MONTH_NAME_DATE = r"^\d\d-[A-Za-z]{3}-(?!0000)\d\d\d\d\z"

_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def parse_date(raw: ColumnOrName) -> Column:
    """Parse a date string, returning null for unsupported formats and invalid dates.

    The string is reordered to year-month-day and cast once. Trying three formatters in turn would
    throw and catch an exception on every mismatch, and would depend on the session's parser policy.
    """
    text = F.trim(raw)

    def substr(start: int, length: int) -> Column:
        return F.substring(text, start, length)

    month_number = F.find_in_set(F.upper(substr(4, 3)), F.lit(_MONTH_NAMES))
    return (
        F.when(text.rlike(ISO_DATE), text)
        .when(
            text.rlike(SLASH_DATE),
            F.concat_ws("-", substr(7, 4), substr(1, 2), substr(4, 2)),
        )
        .when(
            text.rlike(MONTH_NAME_DATE),
            F.concat_ws("-", substr(8, 4), month_number, substr(1, 2)),
        )
        .try_cast("date")
    )


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return day_of_week(day).isin(0, 6)


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the month as a chart label, e.g. 'Aug 2026'."""
    return F.concat(F.monthname(day), F.lit(" "), F.year(day))


def quarter_label(day: ColumnOrName) -> Column:
    """Format the calendar quarter as a chart label, e.g. '2026-Q3'."""
    return F.concat(F.year(day), F.lit("-Q"), F.quarter(day))


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year, identified by the calendar year in which it ends."""
    return F.year(day) + (F.month(day) >= FISCAL_YEAR_FIRST_MONTH).cast("int")


def fiscal_period(day: ColumnOrName) -> Column:
    """Return the month of the fiscal year, from 1 to 12."""
    return F.pmod(F.month(day) - FISCAL_YEAR_FIRST_MONTH, F.lit(12)) + 1


def fiscal_quarter(day: ColumnOrName) -> Column:
    """Return the quarter of the fiscal year, from 1 to 4."""
    return F.ceil(fiscal_period(day) / 3).cast("int")
