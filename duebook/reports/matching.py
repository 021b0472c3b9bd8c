"""Three-way matching of orders, goods receipts and invoices, and order lifecycle reports.

Orders are compared with their invoiced total rather than with individual invoices, because a
partial delivery would otherwise look under-billed. Tolerance checks use cross-multiplication,
which is exact and avoids division by zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import (
    TOTAL,
    null_to_zero,
    percentage,
    total,
    total_or_zero,
)
from duebook.layers.dimensions import with_current_version
from duebook.operators.joins import lookup_join
from duebook.operators.running import with_running_totals
from duebook.policy import MATCH_TOLERANCE_PCT
from duebook.reports.duplicates import DUPLICATE_RULE, RULE_COLUMNS
from duebook.sources.workspace import materialize

EXCEPTION = "Exception - Review"
OVER_BILLED_ADVICE = "Over-billed - do not pay difference"
UNDER_BILLED_ADVICE = "Under-billed - expect further invoices"


def variance(billed_col: str = "total_invoiced") -> Column:
    """Return the billed amount minus ``po_amount``, in the entered currency."""
    return (F.col(billed_col) - F.col("po_amount")).cast(TOTAL)


def is_exception(billed_col: str = "total_invoiced") -> Column:
    """Check whether an order with a positive amount was billed outside the tolerance."""
    return (F.col("po_amount") > 0) & _is_outside_tolerance(billed_col)


def is_over_billed(billed_col: str = "total_invoiced") -> Column:
    """Check whether an order with a positive amount was billed above the tolerance."""
    return is_exception(billed_col) & (variance(billed_col) > 0)


def exception_type() -> Column:
    """Classify an order by comparing its unrounded percentage variance with the tolerance."""
    return (
        F.when(F.col("po_amount") == 0, "Unassessable")
        .when(~_is_outside_tolerance("total_invoiced"), "Within tolerance")
        .when((variance() > 0) == (F.col("po_amount") > 0), "Over-billed")
        .otherwise("Under-billed")
    )


def match_status(unassessable: str) -> Column:
    """Return 'Matched', the exception status, or ``unassessable`` if the PO amount is zero."""
    return (
        F.when(F.col("po_amount") == 0, unassessable)
        .when(is_exception(), EXCEPTION)
        .otherwise("Matched")
    )


def receipt_status(missing: str) -> Column:
    """Return 'Received', or ``missing`` if the order has no goods receipt."""
    return F.when(F.isnull("goods_receipt_date"), missing).otherwise("Received")


def billed_orders(
    orders: DataFrame, invoices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return billed orders with their invoice count, entered-currency total and ``extra_aggs``."""
    invoice_totals = (
        invoices.filter("po_id IS NOT NULL")
        .groupBy("po_id")
        .agg(
            F.count("*").alias("invoice_count"),
            total("amount").alias("total_invoiced"),
            *extra_aggs,
        )
    )
    return orders.join(invoice_totals, "po_id")


def exception_orders(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the billed orders that have a match exception."""
    return billed_orders(orders, invoices).filter(is_exception())


def itemised_orders(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return billed orders with their variance, USD total and invoice IDs.

    ``invoice_ids`` is a single string that grows with the order's invoice count. IDs are sorted and
    concatenated per range partition, so a large order is spread over many tasks and the final task
    only concatenates a few partial results. Spark prunes the column if the caller drops it. Use
    :func:`exception_invoices` for row-level detail at any scale.
    """
    # Checkpoint because range partition boundaries are sampled and must not change on a retry.
    partitioned_invoices = materialize(
        invoices.filter("po_id IS NOT NULL")
        .select("po_id", "invoice_id", "amount", "amount_usd")
        .repartitionByRange("po_id", "invoice_id")
        .withColumn("slice", F.spark_partition_id())
    )
    sorted_id_chunks = F.sort_array(F.collect_list(F.struct("slice", "ids")))
    invoice_totals = (
        partitioned_invoices.groupBy("po_id", "slice")
        .agg(
            F.count("*").alias("invoices"),
            total("amount").alias("amount"),
            total("amount_usd").alias("amount_usd"),
            F.array_join(F.sort_array(F.collect_list("invoice_id")), ", ").alias("ids"),
        )
        .groupBy("po_id")
        .agg(
            null_to_zero(F.sum("invoices")).alias("invoice_count"),
            total("amount").alias("total_invoiced"),
            total("amount_usd").alias("total_invoiced_usd"),
            F.array_join(sorted_id_chunks["ids"], ", ").alias("invoice_ids"),
        )
    )
    # Use a sort-merge join: both sides scale with order count, even if their compressed files
    # look small enough to broadcast.
    return orders.join(invoice_totals.hint("merge"), "po_id").withColumns(
        {
            "variance_amount": variance(),
            "pct_variance": percentage(variance(), "po_amount"),
        }
    )


def build_match_report(
    orders: DataFrame, invoices: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each billed order's match status. Recommendations use the rounded percentage."""
    rounded_pct = F.col("pct_variance")
    recommendation = (
        F.when(rounded_pct.isNull(), "Unassessable")
        .when(rounded_pct > MATCH_TOLERANCE_PCT, OVER_BILLED_ADVICE)
        .when(rounded_pct < -MATCH_TOLERANCE_PCT, UNDER_BILLED_ADVICE)
        .otherwise("Within tolerance")
    )
    return with_current_version(
        itemised_orders(orders, invoices), versions, "vendor_name"
    ).select(
        "po_id",
        "vendor_id",
        "vendor_name",
        "po_date",
        "po_status",
        "po_amount",
        "currency",
        "invoice_count",
        "total_invoiced",
        "variance_amount",
        "pct_variance",
        "invoice_ids",
        receipt_status(missing="NO GOODS RECEIPT").alias("receipt_status"),
        match_status(unassessable="Cannot assess - zero or missing PO value").alias(
            "match_status"
        ),
        recommendation.alias("exception_type"),
    )


def exception_invoices(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return invoices for over-billed and under-billed orders, with a running total per order."""
    exceptions = (
        billed_orders(orders, invoices)
        .select("po_id", exception_type().alias("exception_type"), "po_amount")
        .filter(F.col("exception_type").isin("Over-billed", "Under-billed"))
    )
    detail_cols = ("vendor_id", "invoice_date", "amount", "currency", "status")
    details = lookup_join(invoices, exceptions, "po_id", "inner").select(
        "invoice_id", *exceptions.columns, *detail_cols
    )
    return with_running_totals(
        details,
        ["invoice_date", "invoice_id"],
        {"billed_to_date": "amount"},
        within=["po_id"],
    ).withColumn("billed_to_date", F.col("billed_to_date").cast(TOTAL))


def exception_causes(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Classify each exception by whether excluding suspected duplicate invoices resolves it."""
    flagged = DUPLICATE_RULE.with_lower_partner_flag(
        invoices.select(*RULE_COLUMNS, "po_id")
    )
    is_duplicate = F.col("has_lower_partner")
    cause = (
        F.when(F.col("copy_count") == 0, "PRICE")
        .when(is_exception("total_without_copies"), "BOTH")
        .otherwise("DUPLICATE")
    )
    order_totals = billed_orders(
        orders,
        flagged,
        F.count_if(is_duplicate).alias("copy_count"),
        total_or_zero("amount", ~is_duplicate).alias("total_without_copies"),
    )
    return order_totals.filter(is_exception()).select(
        "po_id",
        "vendor_id",
        "po_amount",
        "total_invoiced",
        "copy_count",
        "total_without_copies",
        cause.alias("cause"),
    )


def unbilled_orders(
    orders: DataFrame, invoices: DataFrame, versions: DataFrame, as_of: date
) -> DataFrame:
    """Return unbilled, non-cancelled orders: accruals if received, otherwise open commitments."""
    unbilled = orders.filter("po_status != 'Cancelled'").join(
        invoices.select("po_id").distinct(), "po_id", "left_anti"
    )
    commitment_type = F.when(
        F.isnull("goods_receipt_date"), "Ordered not received"
    ).otherwise("Received not invoiced")
    return with_current_version(unbilled, versions, "vendor_name").select(
        "po_id",
        "vendor_id",
        "vendor_name",
        "po_date",
        "po_status",
        "goods_receipt_date",
        "po_amount_usd",
        commitment_type.alias("commitment_type"),
        F.datediff(F.lit(as_of), "po_date").alias("days_open"),
    )


def order_cycles(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order's procure-to-pay stage and the days from PO date to each milestone.

    Payments are pre-aggregated per invoice, and invoices per order, to avoid join fan-out.
    """
    payment_totals = payments.groupBy("invoice_id").agg(
        F.count("*").alias("payments"),
        total("amount_paid_usd").alias("paid"),
        F.max("payment_date").alias("last_paid"),
    )
    order_totals = (
        invoices.filter("po_id IS NOT NULL")
        .join(payment_totals, "invoice_id", "left")
        .groupBy("po_id")
        .agg(
            F.count("*").alias("invoice_count"),
            total("amount_usd").alias("invoiced_usd"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.sum("payments").alias("payment_count"),
            total("paid").alias("paid_usd"),
            F.max("last_paid").alias("last_payment_date"),
            F.bool_and(F.isnotnull("payments")).alias("settled"),
        )
    )
    is_settled = F.col("settled")
    stage = (
        F.when(is_settled, "Paid")
        .when(F.col("invoice_count") > 0, "Invoiced")
        .when(F.isnotnull("goods_receipt_date"), "Received")
        .otherwise("Ordered")
    )
    return orders.join(order_totals, "po_id", "left").select(
        "po_id",
        "vendor_id",
        "po_date",
        null_to_zero("invoice_count").alias("invoice_count"),
        null_to_zero("invoiced_usd").alias("invoiced_usd"),
        "first_invoice_date",
        null_to_zero("payment_count").alias("payment_count"),
        null_to_zero("paid_usd").alias("paid_usd"),
        "last_payment_date",
        stage.alias("stage"),
        F.datediff("goods_receipt_date", "po_date").alias("days_to_receipt"),
        F.datediff("first_invoice_date", "po_date").alias("days_to_first_invoice"),
        F.when(is_settled, F.datediff("last_payment_date", "po_date")).alias(
            "days_to_settle"
        ),
    )


def _is_outside_tolerance(billed_col: str) -> Column:
    return F.abs(variance(billed_col)) * 100 > F.abs("po_amount") * MATCH_TOLERANCE_PCT
