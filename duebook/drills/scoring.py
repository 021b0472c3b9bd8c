"""Run the cleaning rules and controls on synthetic extracts and score them against ground truth."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.controls import raw
from duebook.drills.rehearsal import build_findings
from duebook.functions.aging import is_unpaid
from duebook.layers import dimensions
from duebook.layers.books import Books
from duebook.layers.bronze import select_business_columns
from duebook.layers.facts import build_settlements
from duebook.operators.sets import union_by_name, compare_row_counts
from duebook.reports.duplicates import DUPLICATE_RULE, RULE_COLUMNS
from duebook.reports.matching import exception_orders


def detect_findings(
    extracts: Mapping[str, DataFrame], fx_rates: DataFrame
) -> DataFrame:
    """Return all findings detected in the raw extracts, using the ground truth schema."""
    extracts = {name: select_business_columns(df) for name, df in extracts.items()}
    books = Books.from_extracts(extracts, fx_rates, narrow=True).materialized(
        "raw_invoices"
    )
    invoices = books.invoices
    updated_vendors = books["raw_vendors_update"]
    initial_versions = dimensions.build_initial_vendor_versions(books["raw_vendors"])
    changes = dimensions.vendor_changes(initial_versions, updated_vendors).filter(
        "will_apply"
    )
    duplicate_ids = raw.repeated_ids(
        {name: extracts[name] for name in ("raw_invoices", "raw_payments")}
    )
    flagged_invoices = DUPLICATE_RULE.with_lower_partner_flag(
        invoices.select(*RULE_COLUMNS)
    )
    settlements = build_settlements(books.payments, invoices)
    exceptions = exception_orders(books.orders, invoices)

    always_true = F.lit(True)
    table_name = F.col("table_name")
    change_type = F.col("change_type")
    double_load_checks = {
        "INVOICE_LOADED_TWICE": table_name == "raw_invoices",
        "PAYMENT_LOADED_TWICE": table_name == "raw_payments",
    }
    change_checks = {
        "NEW_VENDOR": change_type == "NEW",
        "CHANGED_VENDOR": change_type == "CHANGED",
    }
    missing_value_checks = {
        flag: F.col("data_quality_flags").contains(flag)
        for flag in ("MISSING_PAYMENT_TERMS", "MISSING_REGION")
    }
    return union_by_name(
        [
            build_findings(
                flagged_invoices,
                "invoice_id",
                {"NEAR_DUPLICATE": F.col("has_lower_partner")},
            ),
            build_findings(exceptions, "po_id", {"MATCH_EXCEPTION": always_true}),
            build_findings(invoices, "invoice_id", {"NON_PO_SPEND": F.isnull("po_id")}),
            build_findings(invoices, "invoice_id", {"UNPAID": is_unpaid()}),
            build_findings(
                settlements, "payment_id", {"LATE_PAYMENT": F.col("is_late")}
            ),
            build_findings(
                duplicate_ids.filter("kind = 'DOUBLE_LOAD'"),
                "record_id",
                double_load_checks,
            ),
            build_findings(changes, "vendor_id", change_checks),
            build_findings(updated_vendors, "vendor_id", missing_value_checks),
        ]
    )


def score(detected: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count injected, recovered, missed and unexpected findings by type, matching on record ID.

    Unexpected (``unplanted``) findings were already in the source data or are side effects of
    another defect type.
    """
    is_detected = F.col("actual_copies") > 0
    is_expected = F.col("expected_copies") > 0
    return (
        compare_row_counts(detected, ground_truth)
        .groupBy("finding")
        .agg(
            F.count_if(is_expected).alias("planted"),
            F.count_if(is_expected & is_detected).alias("recovered"),
            F.count_if(~is_detected).alias("missed"),
            F.count_if(~is_expected).alias("unplanted"),
        )
    )
