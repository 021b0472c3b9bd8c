"""Gold fact tables. Lookups never drop or duplicate rows; unmatched rows get a null key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import date_key
from duebook.layers.dimensions import with_as_of_version
from duebook.operators.joins import lookup_join


def assign_vendor_version(
    df: DataFrame, versions: DataFrame, date_column: str
) -> DataFrame:
    """Set ``vendor_key`` and ``vendor_version`` from the version in effect on each document's date."""
    return with_as_of_version(
        df, versions, date_column, "vendor_key", vendor_version="version_number"
    )


def build_settlements(
    payments: DataFrame, invoices: DataFrame, *extra_columns: str, how: str = "inner"
) -> DataFrame:
    """Join payments to their invoice's vendor, dates and ``extra_columns``, and add timing metrics.

    ``days_to_pay`` may be negative; ``days_late`` is at least 0. With ``how="left"``, unmatched
    payments are kept, with nulls in all added columns.
    """
    lookup = invoices.select(
        "invoice_id", "vendor_id", "invoice_date", "due_date", *extra_columns
    )
    days_past_due = F.datediff("payment_date", "due_date")
    return lookup_join(
        payments.drop(*lookup.columns[1:]), lookup, "invoice_id", how
    ).withColumns(
        {
            "days_to_pay": F.datediff("payment_date", "invoice_date"),
            "days_late": F.when(days_past_due < 0, 0).otherwise(days_past_due),
            "is_late": days_past_due > 0,
        }
    )


def with_first_payment(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``first_payment_date``, which is null for invoices with no matching payment."""
    first_dates = payments.groupBy("invoice_id").agg(
        F.min("payment_date").alias("first_payment_date")
    )
    return invoices.join(first_dates, "invoice_id", "left")


def build_order_fact(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Build one fact row per cleaned order, keyed to the vendor version as of the order date."""
    return assign_vendor_version(orders, versions, "po_date").select(
        "po_id",
        "vendor_key",
        "vendor_id",
        "vendor_version",
        date_key("po_date").alias("po_date_key"),
        "po_date",
        date_key("goods_receipt_date").alias("goods_receipt_date_key"),
        "goods_receipt_date",
        "po_amount",
        "currency",
        "po_amount_usd",
        "po_status",
        F.isnotnull("goods_receipt_date").alias("is_goods_received"),
    )


def build_invoice_fact(
    invoices: DataFrame, versions: DataFrame, account_dim: DataFrame
) -> DataFrame:
    """Build one fact row per cleaned invoice, with its vendor version, account and terms as issued."""
    account_lookup = account_dim.select(
        F.col("account_id").alias("gl_account_id"), "account_key"
    )
    keyed_invoices = assign_vendor_version(invoices, versions, "invoice_date")
    return lookup_join(keyed_invoices, account_lookup, "gl_account_id").select(
        "invoice_id",
        "vendor_key",
        "vendor_id",
        "vendor_version",
        "account_key",
        "gl_account_id",
        "po_id",
        date_key("invoice_date").alias("invoice_date_key"),
        "invoice_date",
        date_key("due_date").alias("due_date_key"),
        "due_date",
        "amount",
        "currency",
        "amount_usd",
        "status",
        F.isnull("po_id").alias("is_non_po_spend"),
        F.datediff("due_date", "invoice_date").alias("term_days"),
    )


def build_payment_fact(payments: DataFrame, keyed_invoices: DataFrame) -> DataFrame:
    """Build one fact row per payment, using its invoice's vendor version regardless of payment date."""
    return build_settlements(
        payments, keyed_invoices, "vendor_key", "vendor_version", how="left"
    ).select(
        "payment_id",
        "invoice_id",
        "vendor_key",
        "vendor_id",
        "vendor_version",
        date_key("payment_date").alias("payment_date_key"),
        "payment_date",
        "amount_paid",
        "currency",
        "amount_paid_usd",
        "payment_method",
        "days_to_pay",
        "days_late",
        "is_late",
    )


def find_invoices_to_rekey(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Return invoices whose stored vendor version is no longer the one in effect on their date."""
    old_attributes = versions.select(
        "vendor_key",
        F.col("category").alias("old_category"),
        F.col("payment_terms").alias("old_terms"),
    )
    stale_invoices = with_as_of_version(
        fact,
        versions,
        "invoice_date",
        new_key="vendor_key",
        new_version="version_number",
        new_category="category",
        new_terms="payment_terms",
    ).filter(~F.col("new_version").eqNullSafe(F.col("vendor_version")))
    return lookup_join(stale_invoices, old_attributes, "vendor_key").select(
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "amount_usd",
        F.col("vendor_version").alias("old_version"),
        "new_version",
        "old_category",
        "new_category",
        "old_terms",
        "new_terms",
        "new_key",
    )


def find_orders_to_rekey(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Return orders whose stored vendor version is no longer the one in effect on their date."""
    return (
        with_as_of_version(
            fact,
            versions,
            "po_date",
            new_key="vendor_key",
            new_version="version_number",
        )
        .filter(~F.col("new_key").eqNullSafe(F.col("vendor_key")))
        .select("po_id", "new_key", "new_version")
    )


def update_vendor_keys(fact: DataFrame, key_updates: DataFrame) -> DataFrame:
    """Apply new vendor keys to a fact table. The first column of ``key_updates`` is the join key."""
    join_key = key_updates.columns[0]
    return (
        lookup_join(
            fact, key_updates.select(join_key, "new_key", "new_version"), join_key
        )
        .withColumn("vendor_key", F.coalesce("new_key", "vendor_key"))
        .withColumn("vendor_version", F.coalesce("new_version", "vendor_version"))
        .select(*fact.columns)
    )
