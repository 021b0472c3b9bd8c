"""Suspected duplicate invoices: same vendor and entered amount, dated within a few days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import TOTAL
from duebook.layers.dimensions import with_current_version
from duebook.operators.proximity import EnrichFn, ProximityRule
from duebook.policy import DUPLICATE_WINDOW_DAYS

# Currency is not a match key because each vendor is expected to bill in a single currency.
DUPLICATE_RULE = ProximityRule(
    keys=("vendor_id", "amount"),
    day="invoice_date",
    row_id="invoice_id",
    days=DUPLICATE_WINDOW_DAYS,
)
RULE_COLUMNS = ("invoice_id", "vendor_id", "amount", "invoice_date")


def days_apart() -> Column:
    """Return the number of days between the two invoices in a :data:`DUPLICATE_RULE` pair."""
    return F.abs(F.datediff("lower.invoice_date", "higher.invoice_date"))


def label_by_paid_count(*, neither: str, one: str, both: str) -> Column:
    """Label each pair from :func:`find_suspected_pairs` by how many of its invoices are paid."""
    paid_1 = F.col("invoice_1_status") == "Paid"
    paid_2 = F.col("invoice_2_status") == "Paid"
    return F.when(paid_1 & paid_2, both).when(paid_1 | paid_2, one).otherwise(neither)


def find_suspected_pairs(
    invoices: DataFrame, *passthrough_cols: str, describe: EnrichFn | None = None
) -> DataFrame:
    """Return one row per suspected duplicate pair.

    The amounts, ``passthrough_cols`` and any columns added by ``describe`` come from
    ``invoice_1``, the invoice with the lower id.
    """
    base_cols = (*RULE_COLUMNS, "currency", "amount_usd", "po_id", "status")
    pairs = DUPLICATE_RULE.pairs(
        invoices.select(*base_cols, *passthrough_cols), describe=describe
    )
    extra_cols = pairs.select("lower.*").drop(*base_cols).columns
    return pairs.select(
        F.col("lower.invoice_id").alias("invoice_1"),
        F.col("higher.invoice_id").alias("invoice_2"),
        "lower.vendor_id",
        "lower.amount",
        "lower.currency",
        "lower.amount_usd",
        F.col("lower.invoice_date").alias("invoice_1_date"),
        F.col("higher.invoice_date").alias("invoice_2_date"),
        days_apart().alias("days_apart"),
        F.col("lower.po_id").alias("invoice_1_po"),
        F.col("higher.po_id").alias("invoice_2_po"),
        F.col("lower.status").alias("invoice_1_status"),
        F.col("higher.status").alias("invoice_2_status"),
        *[f"lower.{column}" for column in extra_cols],
    )


def build_pair_report(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Return suspected duplicate pairs with the current vendor name and a recommended action."""
    action = label_by_paid_count(
        neither="NEITHER PAID - block before payment run",
        one="ONE PAID - hold the second",
        both="BOTH PAID - recover overpayment",
    )

    def with_vendor_name(df: DataFrame) -> DataFrame:
        return with_current_version(df, versions, "vendor_name")

    return find_suspected_pairs(invoices, describe=with_vendor_name).select(
        "invoice_1",
        "invoice_2",
        "vendor_id",
        "vendor_name",
        "amount",
        "currency",
        F.col("amount_usd").alias("potential_duplicate_amount_usd"),
        "invoice_1_date",
        "invoice_2_date",
        "days_apart",
        "invoice_1_po",
        "invoice_2_po",
        "invoice_1_status",
        "invoice_2_status",
        action.alias("recommended_action"),
    )


def group_duplicate_cases(invoices: DataFrame) -> DataFrame:
    """Cluster overlapping pairs into cases, so exposure is counted once per duplicate invoice."""
    clustered = DUPLICATE_RULE.clusters(
        invoices.select(*RULE_COLUMNS, "amount_usd"), "amount_usd"
    )
    return clustered.select(
        "invoice_id",
        "vendor_id",
        "invoice_date",
        "amount_usd",
        "cluster_id",
        (F.col("invoice_id") == F.col("cluster_id")).alias("is_original"),
        "cluster_size",
        F.col("repeated_value").cast(TOTAL).alias("cluster_exposure_usd"),
    )
