"""Metrics computed from small mergeable aggregates and sketches to avoid a full sort or shuffle."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import fiscal_year
from duebook.functions.money import TOTAL, total
from duebook.functions.text import null_to_unknown
from duebook.layers.dimensions import with_account, with_as_of_version
from duebook.layers.facts import build_settlements
from duebook.operators.running import with_group_total
from duebook.sources.workspace import materialize

_PERCENTILES = (50, 90, 99)

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14


def days_to_pay_percentiles(
    invoices: DataFrame, payments: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute p50, p90 and p99 of days to pay per vendor category and overall ('All').

    Days are integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        with_as_of_version(
            build_settlements(payments, invoices), versions, "invoice_date", "category"
        )
        .withColumn(
            "category", F.explode(F.array(null_to_unknown("category"), F.lit("All")))
        )
        .groupBy("category", "days_to_pay")
        .agg(F.count("*").alias("payments"))
    )
    category_window = Window.partitionBy("category")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("payments").over(category_window.orderBy("days_to_pay")),
            "payment_count": F.sum("payments").over(category_window),
        }
    )
    return cumulative.groupBy("category", "payment_count").agg(
        *[
            F.min(
                F.when(
                    F.col("so_far") * 100 >= F.col("payment_count") * pct,
                    F.col("days_to_pay"),
                )
            ).alias(f"p{pct}_days")
            for pct in _PERCENTILES
        ]
    )


def estimate_active_vendors(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate distinct vendors and orders per department, by fiscal year and overall ('All').

    The yearly sketches are merged for 'All', so a vendor active in two years counts once.
    """
    yearly_sketches = (
        with_account(invoices, accounts, "department")
        .groupBy("department", fiscal_year("invoice_date").alias("fiscal_year"))
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("vendor_id", _REGISTER_BITS).alias("vendors"),
            F.hll_sketch_agg("po_id", _REGISTER_BITS).alias("orders"),
        )
    )
    periods = F.array(F.col("fiscal_year").cast("string"), F.lit("All"))
    return (
        yearly_sketches.withColumn("period", F.explode(periods))
        .groupBy("department", "period")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("active_vendors"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("billed_orders"),
        )
    )


def find_dominant_vendors(
    invoices: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return vendors with at least ``min_share`` of total positive spend, without a global sort.

    Partial aggregation runs before the shuffle, so exact sums cost no more than a sketch would.
    """
    vendor_spend = (
        invoices.filter("amount_usd > 0")
        .groupBy("vendor_id")
        .agg(total("amount_usd").alias("estimated_spend_usd"))
    )
    return (
        with_group_total(
            materialize(vendor_spend), "total_spend_usd", "estimated_spend_usd"
        )
        .withColumn("total_spend_usd", F.col("total_spend_usd").cast(TOTAL))
        .filter(F.col("estimated_spend_usd") >= F.col("total_spend_usd") * min_share)
    )
