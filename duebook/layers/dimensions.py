"""Gold dimensions: calendar, expense account and vendor (SCD Type 2)."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import as_column, dates
from duebook.functions.text import null_to_unknown
from duebook.operators.history import END, START, Type2Dimension, stored_column
from duebook.operators.joins import lookup_join
from duebook.operators.running import with_rank
from duebook.policy import CALENDAR_END, CALENDAR_START

VENDOR_HISTORY = Type2Dimension(
    business_key="vendor_id",
    surrogate_key="vendor_key",
    tracked=("category", "payment_terms"),
    created_on="source_creation_date",
    changed_on="source_last_update",
)

_VENDOR_ATTRIBUTES = (
    "vendor_name",
    "category",
    "region",
    "payment_terms",
    "payment_terms_days",
    "currency",
)
_VERSION_COLUMNS = (
    "vendor_key",
    "vendor_id",
    "version_number",
    *_VENDOR_ATTRIBUTES,
    START,
    END,
    "is_current",
    "source_creation_date",
    "source_last_update",
    "data_quality_flags",
)

# Maps each calendar dimension column to the function that derives it from a date.
CALENDAR_COLUMNS: dict[str, Callable[[Column], Column]] = {
    "date_key": dates.date_key,
    "full_date": as_column,
    "day_of_month": F.dayofmonth,
    "day_of_week": dates.day_of_week,
    "day_name": F.dayname,
    "is_weekend": dates.is_weekend,
    "month_number": F.month,
    "month_name": F.monthname,
    "month_year": dates.month_label,
    "quarter_number": F.quarter,
    "quarter_name": dates.quarter_label,
    "year_number": F.year,
    "fiscal_year": dates.fiscal_year,
    "fiscal_quarter": dates.fiscal_quarter,
    "fiscal_period": dates.fiscal_period,
}


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension with one row per day from ``start`` to ``end``, inclusive."""
    day_offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return day_offsets.select(
        *[derive(day).alias(name) for name, derive in CALENDAR_COLUMNS.items()]
    )


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Assign accounts surrogate keys starting at 1, ordered by account id. No history is kept."""
    attributes = ["account_id", "account_name", "cost_center", "department"]
    keyed_accounts = with_rank(
        accounts.select(*attributes), "account_key", ["account_id"]
    )
    return keyed_accounts.select("account_key", *attributes)


def with_account(invoices: DataFrame, accounts: DataFrame, *columns: str) -> DataFrame:
    """Add string attributes of each invoice's account, defaulting to 'Unknown' if unmatched."""
    account_lookup = accounts.select(
        F.col("account_id").alias("gl_account_id"), *columns
    )
    return lookup_join(invoices, account_lookup, "gl_account_id").withColumns(
        {column: null_to_unknown(column) for column in columns}
    )


def build_initial_vendor_versions(vendors: DataFrame) -> DataFrame:
    """Build version 1 of each vendor, effective from its creation so historical documents match."""
    return VENDOR_HISTORY.initial(_to_vendor_snapshot(vendors)).select(
        *_VERSION_COLUMNS
    )


def merge_vendor_extract(versions: DataFrame, vendors: DataFrame) -> DataFrame:
    """Merge a later extract into the vendor history. Only category and payment terms are versioned."""
    return VENDOR_HISTORY.merge(versions, _to_vendor_snapshot(vendors))


def vendor_changes(versions: DataFrame, vendors: DataFrame) -> DataFrame:
    """Preview the change :func:`merge_vendor_extract` would make for each vendor in the extract."""
    return VENDOR_HISTORY.compare(versions, _to_vendor_snapshot(vendors)).select(
        "vendor_id",
        "change_type",
        stored_column("category").alias("category_before"),
        F.col("category").alias("category_after"),
        stored_column("payment_terms").alias("terms_before"),
        F.col("payment_terms").alias("terms_after"),
        "new_start_date",
        "will_apply",
    )


def find_rejected_vendor_changes(versions: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return new and changed vendors that a merge skips because their date is missing or too early."""
    changes = vendor_changes(versions, vendors)
    return changes.filter("change_type != 'UNCHANGED' AND NOT will_apply").drop(
        "will_apply"
    )


def with_as_of_version(
    documents: DataFrame,
    versions: DataFrame,
    date_column: str,
    *columns: str,
    **aliases: str
) -> DataFrame:
    """Add vendor attributes as of each document's ``date_column``, or null if no version matches."""
    return VENDOR_HISTORY.at(
        documents, versions, date_column, {name: name for name in columns} | aliases
    )


def with_current_version(
    df: DataFrame, versions: DataFrame, *columns: str, **aliases: str
) -> DataFrame:
    """Add attributes from the vendor's current version, or null if it has none."""
    return VENDOR_HISTORY.today(
        df, versions, {name: name for name in columns} | aliases
    )


def _to_vendor_snapshot(vendors: DataFrame) -> DataFrame:
    return vendors.select(
        "vendor_id",
        *_VENDOR_ATTRIBUTES,
        F.col("creation_date").alias("source_creation_date"),
        F.col("last_update_date").alias("source_last_update"),
        "data_quality_flags",
    )
