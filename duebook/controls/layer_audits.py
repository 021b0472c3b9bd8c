"""Post-load quality checks for each layer, run against the data that was actually written."""

from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.controls.outcomes import ControlResult, expect_no_violations, measure
from duebook.functions import any_of
from duebook.functions.dates import date_key
from duebook.functions.money import MONEY, null_to_zero, to_usd, total_or_zero
from duebook.functions.text import empty_to_null, null_to_empty
from duebook.layers import silver
from duebook.layers.books import STAR_TABLES, Books
from duebook.layers.bronze import LINEAGE_COLUMNS, select_business_columns
from duebook.layers.dimensions import with_as_of_version
from duebook.operators.history import END, START
from duebook.operators.joins import lookup_join
from duebook.operators.sets import checksum, mismatched_row_count, compare_row_counts
from duebook.policy import OPEN_END, UNKNOWN, VOCABULARIES


class Audit(NamedTuple):
    """Load log metrics for one stored table, and the control results derived from them."""

    figures: dict[str, Any]
    outcomes: list[ControlResult]


def audit_bronze_lineage(name: str, bronze_df: DataFrame) -> Audit:
    """Check that business columns are strings and each row traces to its own source file position."""
    row_number = F.col("_file_row_number")
    file_stats_df = bronze_df.groupBy("_source_file").agg(
        F.count("*").alias("rows"),
        F.count_if(any_of(map(F.isnull, LINEAGE_COLUMNS))).alias("untraced"),
        ((F.min(row_number) != 2) | (F.max(row_number) <= F.count("*"))).alias(
            "misnumbered"
        ),
        F.max("_load_ts").alias("loaded_at"),
    )
    metrics = {"table_name": name} | measure(
        file_stats_df,
        rows_loaded=null_to_zero(F.sum("rows")),
        rows_without_lineage=null_to_zero(F.sum("untraced")),
        source_files=F.count("*"),
        misnumbered_files=F.count_if("misnumbered"),
        first_source_file=F.min("_source_file"),
        loaded_at=F.max("loaded_at"),
    )
    violations = {
        "non_text_columns": sum(
            dtype != "string" for _, dtype in select_business_columns(bronze_df).dtypes
        ),
        "rows_without_lineage": metrics["rows_without_lineage"],
        "misnumbered_files": metrics["misnumbered_files"],
    }
    return Audit(metrics, expect_no_violations(name, violations))


def audit_bronze_checksum(
    name: str, bronze_df: DataFrame, source_df: DataFrame
) -> Audit:
    """Compare row count and checksum with the source, treating empty strings as null."""
    checksum_expr = checksum(map(null_to_empty, source_df.columns))
    actual, expected = (
        measure(df, row_count=F.count("*"), content=checksum_expr)
        for df in (bronze_df, source_df)
    )
    results = [
        ControlResult(name, "rows_loaded", actual["row_count"], expected["row_count"]),
        ControlResult(
            name, "checksum_differs", int(actual["content"] != expected["content"])
        ),
    ]
    return Audit({}, results)


def audit_bronze_exact_match(
    name: str, bronze_df: DataFrame, source_df: DataFrame
) -> Audit:
    """Check that rows match the source, including duplicates, treating empty strings as null."""
    columns = source_df.columns
    expected_df = source_df.select(
        *[empty_to_null(F.col(column)).alias(column) for column in columns]
    )
    actual_count = F.col("actual_copies")

    def weighted_sum(row_value: Column) -> Column:
        return null_to_zero(F.sum(actual_count * row_value))

    metrics = measure(
        compare_row_counts(bronze_df.select(*columns), expected_df),
        distinct_rows=F.count_if(actual_count > 0),
        null_cells=weighted_sum(
            sum(F.isnull(column).cast("int") for column in columns)
        ),
        total_chars=weighted_sum(F.length(F.concat_ws("", *columns))),
        rows_differing=mismatched_row_count(),
    )
    return Audit(
        metrics, [ControlResult(name, "rows_differing", metrics["rows_differing"])]
    )


def audit_silver_table(
    name: str, silver_df: DataFrame, removed_df: DataFrame, source_df: DataFrame
) -> Audit:
    """Check types, completeness, validity and uniqueness, and reconcile counts with the source."""
    rules = silver.RULES[name]
    dtypes = dict(silver_df.dtypes)
    string_cols = [
        F.col(column) for column, dtype in dtypes.items() if dtype == "string"
    ]
    allowed_values = {
        column: (*VOCABULARIES[column], UNKNOWN)
        for column in dtypes.keys() & VOCABULARIES
    }
    violations = measure(
        silver_df,
        silver_rows=F.count("*"),
        repeated_ids=F.count("*") - F.countDistinct(rules.id_column),
        missing_required_values=F.count_if(
            any_of(map(F.isnull, [*rules.required, *allowed_values]))
        ),
        untidy_text=F.count_if(
            any_of((col != F.trim(col)) | (col == "") for col in string_cols)
        ),
        unlisted_labels=F.count_if(
            any_of(~F.col(c).isin(*values) for c, values in allowed_values.items())
        ),
        inconsistent_flags=F.count_if(
            ~F.col("is_dq_flagged").eqNullSafe(F.isnotnull("data_quality_flags"))
        ),
    )
    expected_types = {
        column: "date" for column in rules.columns if column.endswith("_date")
    }
    expected_types |= {
        column: MONEY for column in (rules.amount, rules.usd_column) if column
    }
    violations["mistyped_columns"] = sum(
        dtypes[column] != dtype for column, dtype in expected_types.items()
    )

    reason = F.col("reason")
    row_counts = {"silver_rows": violations.pop("silver_rows")} | measure(
        removed_df,
        repeated_rows=null_to_zero(F.sum(F.col("copies") - 1)),
        invalid_rows=F.count_if(~reason.isin(silver.EXACT_REPEAT, silver.ID_CONFLICT)),
        conflict_rows=F.count_if(reason == silver.ID_CONFLICT),
    )
    source_count = source_df.count()
    rejected_count = row_counts["invalid_rows"] + row_counts["conflict_rows"]
    return Audit(
        {"table_name": name, "bronze_rows": source_count, **row_counts},
        [
            ControlResult(
                name, "rows_accounted_for", sum(row_counts.values()), source_count
            ),
            *expect_no_violations(name, violations),
            ControlResult(name, "quarantined_rows", rejected_count, blocking=False),
        ],
    )


def check_currency_conversion(
    subject: str, df: DataFrame, rules: silver.CleaningRules, fx_rates: DataFrame
) -> ControlResult:
    """Check that each stored USD amount equals the original amount converted at its FX rate."""
    rates_df = fx_rates.selectExpr("currency_code AS currency", "rate_to_usd")
    is_incorrect = _is_mismatch(rules.usd_column, to_usd(rules.amount, "rate_to_usd"))
    mismatches_df = lookup_join(df, rates_df, "currency").filter(is_incorrect)
    return ControlResult(subject, "wrong_usd_amounts", mismatches_df.count())


def check_imputation_flags(name: str, vendors: DataFrame) -> ControlResult:
    """Warn about imputed payment terms with no flag, which occurs when the source value is blank."""
    is_flagged = null_to_empty("data_quality_flags").contains("MISSING_PAYMENT_TERMS")
    unflagged_df = vendors.filter((F.col("payment_terms") == UNKNOWN) & ~is_flagged)
    return ControlResult(
        name, "imputed_without_flag", unflagged_df.count(), blocking=False
    )


def check_calendar_dimension(calendar: DataFrame) -> list[ControlResult]:
    """Check that every date in the calendar's range appears exactly once."""
    distinct_days = F.countDistinct("full_date")
    expected_days = null_to_zero(F.datediff(F.max("full_date"), F.min("full_date")) + 1)
    return expect_no_violations(
        "dim_date",
        measure(
            calendar,
            repeated_days=F.count("*") - distinct_days,
            missing_days=expected_days - distinct_days,
        ),
    )


def check_vendor_dimension(versions: DataFrame) -> list[ControlResult]:
    """Check for unique keys and contiguous versions ending in one open, current row per vendor.

    A vendor has at most one version per merged extract, so window partitions stay small.
    """
    next_start = F.lead(START).over(
        Window.partitionBy("vendor_id").orderBy("version_number")
    )
    days_to_next = F.datediff("next_start", END)
    is_last = F.isnull("next_start")
    violations = measure(
        versions.withColumn("next_start", next_start),
        missing_or_repeated_keys=F.count("*") - F.countDistinct("vendor_key"),
        wrong_current_flags=F.count_if(F.col("is_current") != is_last),
        closed_last_versions=F.count_if(is_last & (F.col(END) != OPEN_END)),
        reversed_ranges=F.count_if(F.col(END) < F.col(START)),
        overlaps=F.count_if(days_to_next < 1),
        gaps=F.count_if(days_to_next > 1),
    )
    return expect_no_violations("dim_vendor", violations)


def fact(name: str, star: Books, silver_books: Books) -> Audit:
    """Reconcile a fact table's counts and totals with Silver, and check its keys against its dates.

    Vendor versions resolved by date are looked up again by key only if a key check fails.
    """
    table = STAR_TABLES[name]
    usd_col = silver.RULES[name].usd_column
    fact_df, checks, broken_keys = _CROSS_CHECKS[name](star)
    for key in fact_df.columns:
        if key.endswith("_date_key"):
            checks[f"wrong_{key}"] = _is_mismatch(
                key, date_key(key.removesuffix("_key"))
            )
    checks = {
        "routes_disagree": _is_mismatch("vendor_key", F.col("expected_key")),
        **checks,
    }
    # Evaluate checks before the key lookup so it shuffles their results, not their input columns.
    checked_df = fact_df.withColumns(checks)
    is_current = F.col("is_current")
    broken_keys += (F.isnotnull("vendor_key") & is_current.isNull(),)
    compute_metrics = partial(
        measure,
        gold_rows=F.count("*"),
        gold_usd=total_or_zero(usd_col),
        on_current_version=F.count_if(is_current),
        on_closed_version=F.count_if(~is_current),
        without_version=F.count_if(F.isnull("vendor_key")),
        broken_keys=sum(map(F.count_if, broken_keys)),
        **{check: F.count_if(check) for check in checks},
    )
    metrics = (
        compute_metrics(checked_df) if "is_current" in checked_df.columns else None
    )
    if metrics is None or metrics["routes_disagree"] or metrics["broken_keys"]:
        version_lookup_df = star.versions.select("vendor_key", is_current)
        metrics = compute_metrics(
            lookup_join(checked_df.drop("is_current"), version_lookup_df, "vendor_key")
        )
    metrics |= measure(
        silver_books[name], silver_rows=F.count("*"), silver_usd=total_or_zero(usd_col)
    )
    violations = {check: metrics[check] for check in ("broken_keys", *checks)}
    return Audit(
        {"fact_table": table, **metrics},
        [
            ControlResult(
                table, "rows_from_silver", metrics["gold_rows"], metrics["silver_rows"]
            ),
            ControlResult(
                table, "usd_from_silver", metrics["gold_usd"], metrics["silver_usd"]
            ),
            *expect_no_violations(table, violations),
            ControlResult(
                table,
                "rows_without_version",
                metrics["without_version"],
                blocking=False,
            ),
        ],
    )


def _is_mismatch(column: str, expected: Column) -> Column:
    return ~F.col(column).eqNullSafe(expected)


class _CrossCheck(NamedTuple):
    """Fact rows with an independently derived ``expected_key``, plus table-specific checks."""

    rows: DataFrame
    violations: dict[str, Column]
    broken_keys: tuple[Column, ...] = ()


def _with_expected_version(
    fact_df: DataFrame, versions: DataFrame, date_col: str
) -> DataFrame:
    """Add ``expected_key`` as of ``date_col``, and ``is_current`` (null if the key is not unique)."""
    is_unique_key = F.count("vendor_key").over(Window.partitionBy("vendor_key")) == 1
    version_lookup_df = versions.withColumn(
        "is_current", F.when(is_unique_key, F.col("is_current"))
    )
    return with_as_of_version(
        fact_df, version_lookup_df, date_col, "is_current", expected_key="vendor_key"
    )


def _cross_check_orders(star: Books) -> _CrossCheck:
    return _CrossCheck(
        _with_expected_version(star.orders, star.versions, "po_date"), {}
    )


def _cross_check_invoices(star: Books) -> _CrossCheck:
    invoices_df = _with_expected_version(star.invoices, star.versions, "invoice_date")
    return _CrossCheck(
        lookup_join(
            invoices_df,
            star.accounts.select("account_key", "account_id"),
            "account_key",
        ),
        {
            "wrong_term_days": _is_mismatch(
                "term_days", F.datediff("due_date", "invoice_date")
            )
        },
        (F.isnotnull("account_key") & F.isnull("account_id"),),
    )


def _cross_check_payments(star: Books) -> _CrossCheck:
    invoices_df = star.invoices.select(
        "invoice_id",
        "invoice_date",
        "due_date",
        F.col("vendor_key").alias("expected_key"),
    )
    days_late = F.datediff(F.greatest("payment_date", "due_date"), "due_date")
    violations = {
        "wrong_days_to_pay": _is_mismatch(
            "days_to_pay", F.datediff("payment_date", "invoice_date")
        ),
        "wrong_days_late": _is_mismatch("days_late", days_late),
    }
    return _CrossCheck(
        lookup_join(star.payments, invoices_df, "invoice_id"), violations
    )


_CROSS_CHECKS = {
    "raw_purchase_orders": _cross_check_orders,
    "raw_invoices": _cross_check_invoices,
    "raw_payments": _cross_check_payments,
}
