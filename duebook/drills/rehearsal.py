"""Build a full set of synthetic extracts by injecting known defects into the cleaned tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.drills.defects import DefectInjector
from duebook.functions.aging import is_overdue, is_unpaid
from duebook.functions.money import total
from duebook.layers.books import Books
from duebook.layers.facts import build_settlements
from duebook.operators.joins import lookup_join
from duebook.operators.sets import union_by_name
from duebook.policy import UNKNOWN, VOCABULARIES
from duebook.sources.tables import EXTRACT_COLUMNS
from duebook.sources.workspace import materialize


@dataclass(frozen=True)
class DefectRates:
    """Probability of each defect type per eligible row."""

    split_invoices: float = 0.05
    late_payments: float = 0.05
    mispriced_orders: float = 0.05
    non_po_purchases: float = 0.03
    near_duplicates: float = 0.02
    double_loads: float = 0.005
    blank_vendor_values: float = 0.07
    changed_vendors: float = 0.12
    new_vendors: float = 0.04


class SyntheticDelivery(NamedTuple):
    """Six raw ``extracts``, ground ``truth`` (one row per injected defect) and control ``totals``."""

    extracts: dict[str, DataFrame]
    truth: DataFrame
    totals: DataFrame


def compute_control_totals(
    invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute the totals by transaction currency that loading and cleaning must preserve."""
    invoice_totals = invoices.groupBy("currency").agg(
        F.count("*").alias("invoices"),
        total("amount").alias("invoiced"),
        total("amount", is_unpaid()).alias("outstanding"),
        total("amount", is_overdue(as_of)).alias("overdue"),
    )
    payment_totals = (
        build_settlements(payments, invoices)
        .groupBy("currency")
        .agg(
            total("amount_paid").alias("paid"),
            F.avg("days_to_pay").alias("avg_dpo_days"),
        )
    )
    return invoice_totals.join(payment_totals, "currency", "left")


def build_findings(
    df: DataFrame, id_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return a (``finding``, ``record_id``) row for each condition that an input row matches."""
    findings = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    return df.select(
        F.explode(findings).alias("finding"), F.col(id_col).alias("record_id")
    )


def build_synthetic_delivery(
    books: Books, as_of: date, seed: int = 0, shares: DefectRates = DefectRates()
) -> SyntheticDelivery:
    """Inject defects into invoices, payments, orders and vendors without dropping any rows."""
    injector = DefectInjector(seed)
    invoices = materialize(
        _inject_invoice_defects(injector, books.invoices, as_of, shares)
    )
    billed = invoices.groupBy("po_id").agg(total("amount").alias("billed"))
    orders = injector.price_variances(
        lookup_join(books.orders, billed, "po_id"), shares.mispriced_orders
    )
    settlements = build_settlements(books.payments, invoices, how="left")
    payments = injector.late_payments(settlements, shares.late_payments, as_of)
    orders = materialize(orders)
    payments = materialize(payments)
    initial_vendors = materialize(
        _inject_vendor_defects(injector, books["raw_vendors"], shares)
    )
    updated_vendors = injector.vendor_changes(
        initial_vendors, shares.changed_vendors, as_of
    )

    tables = {
        "raw_gl_accounts": books.accounts,
        "raw_vendors": initial_vendors.filter("NOT is_new"),
        "raw_vendors_update": updated_vendors,
        "raw_purchase_orders": orders,
        "raw_invoices": injector.double_loads(
            invoices, "invoice_id", shares.double_loads
        ),
        "raw_payments": injector.double_loads(
            payments, "payment_id", shares.double_loads
        ),
    }
    is_new = F.col("is_new")
    ground_truth = [
        build_findings(orders, "po_id", {"MATCH_EXCEPTION": F.col("is_mispriced")}),
        build_findings(
            invoices,
            "invoice_id",
            {
                "NON_PO_SPEND": F.col("is_off_order"),
                "NEAR_DUPLICATE": F.isnotnull("original_id"),
                "UNPAID": F.col("is_reopened"),
                "INVOICE_LOADED_TWICE": injector.is_loaded_twice(
                    "invoice_id", shares.double_loads
                ),
            },
        ),
        build_findings(
            payments,
            "payment_id",
            {
                "LATE_PAYMENT": F.col("is_delayed"),
                "PAYMENT_LOADED_TWICE": injector.is_loaded_twice(
                    "payment_id", shares.double_loads
                ),
            },
        ),
        build_findings(
            updated_vendors,
            "vendor_id",
            {
                "NEW_VENDOR": is_new,
                "CHANGED_VENDOR": F.col("is_changed") & ~is_new,
                "MISSING_PAYMENT_TERMS": F.isnull("payment_terms"),
                "MISSING_REGION": F.isnull("region"),
            },
        ),
    ]
    extracts = {
        name: _to_raw_extract(injector, name, df) for name, df in tables.items()
    }
    return SyntheticDelivery(
        extracts,
        union_by_name(ground_truth),
        compute_control_totals(invoices, payments, as_of),
    )


def _inject_vendor_defects(
    injector: DefectInjector, vendors: DataFrame, shares: DefectRates
) -> DataFrame:
    optional_cols = ["payment_terms", "region"]
    vendors = vendors.replace(UNKNOWN, None, optional_cols)
    for column in optional_cols:
        vendors = injector.blanks(
            vendors, "vendor_id", column, shares.blank_vendor_values
        )
    return injector.new_vendors(vendors, shares.new_vendors)


def _inject_invoice_defects(
    injector: DefectInjector, invoices: DataFrame, as_of: date, shares: DefectRates
) -> DataFrame:
    invoices = injector.split_invoices(invoices, shares.split_invoices)
    invoices = union_by_name(
        [invoices, injector.near_duplicates(invoices, shares.near_duplicates, as_of)]
    )
    return injector.unpaid_by_band(
        injector.non_po_spend(invoices, shares.non_po_purchases), as_of
    )


def _to_raw_extract(
    injector: DefectInjector, table_name: str, df: DataFrame
) -> DataFrame:
    """Select the extract's columns as strings, with mixed date formats and noisy labels and names."""
    columns = EXTRACT_COLUMNS[table_name]
    id_col = columns[0]
    text_cols = sorted(
        {*VOCABULARIES, "currency", "payment_terms", "vendor_name"} & set(columns)
    )
    noisy_df = injector.text_noise(
        injector.date_formats(df.select(*columns), id_col), id_col, text_cols
    )
    return noisy_df.select(*[F.col(column).cast("string") for column in columns])
