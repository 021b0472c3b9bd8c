"""Silver layer: extracts typed, standardised, converted to USD and deduplicated by id.

Cleaning normalises formatting without changing meaning. Near-duplicate invoices, non-PO spend,
price variances and late payments are business findings, so they are kept and at most flagged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook import policy
from duebook.functions import any_of, built_once
from duebook.functions.dates import parse_date
from duebook.functions.money import parse_amount, to_usd
from duebook.functions.text import (
    clean_code,
    clean_text,
    company_name,
    empty_to_null,
    concat_flags,
    null_to_empty,
    null_to_unknown,
    to_label,
)
from duebook.operators.joins import is_broadcast_enabled, lookup_join
from duebook.operators.repeats import split_by_key_frequency, flag_possible_duplicates
from duebook.sources.tables import EXTRACT_COLUMNS

EXACT_REPEAT = "EXACT_REPEAT"
ID_CONFLICT = "ID_CONFLICT"
FLAG_COLUMNS = ("data_quality_flags", "is_dq_flagged")


def raw_col(column: str) -> Column:
    """Return a column's raw source text after validation, with nulls as empty strings."""
    return F.col(f"raw_{column}")


@dataclass(frozen=True)
class CleaningRules:
    """Validation and cleaning rules for one extract type.

    A row is valid if all but its ``optional`` columns are populated, its ``required_dates`` can be
    parsed, and its ``amount`` can be parsed and converted to USD. ``values`` returns the Silver
    column expressions for valid rows, and ``flags`` returns their data quality conditions.
    """

    columns: tuple[str, ...]
    values: Callable[[], dict[str, Column]]
    flags: Callable[[], dict[str, Column]] = dict
    optional: tuple[str, ...] = ()
    required_dates: tuple[str, ...] = ()
    amount: str | None = None

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def usd_column(self) -> str | None:
        return self.amount and f"{self.amount}_usd"

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def raw_columns(self) -> list[str]:
        return [f"raw_{column}" for column in self.columns]

    @property
    def parsed_columns(self) -> list[str]:
        amount_columns = filter(None, [self.amount, self.usd_column])
        return [*self.required_dates, *amount_columns]


def validate_rows(
    df: DataFrame, rules: CleaningRules, fx_rates: DataFrame | None = None
) -> DataFrame:
    """Parse the columns needed for validation and add ``reject_reason``, null for valid rows.

    Source values move to ``raw_<column>``. No rows are dropped or duplicated: a currency with
    multiple FX rates uses the lowest. Supports streaming DataFrames.
    """
    passthrough_columns = [
        column for column in df.columns if column not in rules.columns
    ]
    parsed = df.select(*passthrough_columns, *_parsed_columns(rules))
    if rules.amount is None:
        return parsed.withColumn("reject_reason", _reject_reason(rules))
    rates = fx_rates.groupBy(F.col("currency_code").alias("currency")).agg(
        F.min("rate_to_usd").alias("rate_to_usd")
    )
    return (
        lookup_join(parsed, rates, "currency")
        .withColumn(rules.usd_column, to_usd(rules.amount, "rate_to_usd"))
        .withColumn("reject_reason", _reject_reason(rules))
        .drop("currency", "rate_to_usd")
    )


def deduplicate_valid_rows(
    validated: DataFrame, rules: CleaningRules, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the first valid row per id, ordered by the raw text columns from left to right.

    A min aggregation collapses duplicates before the shuffle and is independent of input order.
    Invalid rows sort last and are dropped afterwards, because an earlier filter would be pushed
    down to the scan and parse every row twice. Rows are shuffled as whole structs, so every
    reference to the table in a query needs the same exchange, which Spark reuses.
    """
    keys = [*per, rules.id_column]
    min_rows = validated.groupBy(*keys).agg(_min_row(rules))
    return min_rows.filter("NOT row.is_invalid").select(*keys, "row.*")


def conform(
    valid_rows: DataFrame, rules: CleaningRules, keep: Sequence[str] = ()
) -> DataFrame:
    """Project valid rows to the ``keep`` columns, followed by the Silver columns and quality flags."""
    return valid_rows.withColumns(rules.values()).select(*keep, *_silver_columns(rules))


def clean(
    df: DataFrame,
    rules: CleaningRules,
    fx_rates: DataFrame | None = None,
    per: Sequence[str] = (),
    narrow: bool = False,
) -> DataFrame:
    """Return an extract's Silver rows, deduplicated by id and any columns in ``per``.

    By default every row is parsed and shuffled once, however often a query references the table.
    ``narrow`` suits a single pass over a few columns or rows: only rows with duplicate ids are sorted
    and shuffled, while the rest come straight from the scan and benefit from predicate pushdown.
    This needs a size-bounded broadcast, so broadcasts must be enabled. The result is the same.
    """
    if not (narrow and is_broadcast_enabled(df.sparkSession)):
        return conform(
            deduplicate_valid_rows(validate_rows(df, rules, fx_rates), rules, per),
            rules,
            per,
        )
    splits = split_by_key_frequency(df, [*per, F.trim(rules.id_column)])
    unique_rows, duplicate_rows = (
        validate_rows(split, rules, fx_rates) for split in splits
    )
    valid_unique_rows = unique_rows.select(
        *per, *rules.raw_columns, _parsed_if_valid(rules)
    )
    deduplicated = deduplicate_valid_rows(duplicate_rows, rules, per).drop("is_invalid")
    return conform(valid_unique_rows.unionByName(deduplicated), rules, per)


def get_valid_rows(
    df: DataFrame,
    rules: CleaningRules,
    fx_rates: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned valid rows of a table or stream, without deduplication or quality flags."""
    valid_rows = validate_rows(df, rules, fx_rates).filter("reject_reason IS NULL")
    return conform(valid_rows, rules, keep).drop(*FLAG_COLUMNS)


def get_removed_rows(
    df: DataFrame, rules: CleaningRules, fx_rates: DataFrame | None = None
) -> DataFrame:
    """Return each distinct source row for which :func:`clean` drops some or all ``copies``.

    ``reason`` is the row's reject reason, ID_CONFLICT if a different row is kept for its id, or
    EXACT_REPEAT if the row is kept and only its duplicates are dropped. Counting hashed ids first
    keeps the vast majority of rows out of every full-row shuffle.
    """
    id_column = rules.id_column
    flagged = flag_possible_duplicates(df, [F.trim(id_column)])
    is_candidate = F.isnotnull("reject_reason") | F.col("may_repeat")
    candidate = F.struct(
        id_column, "reject_reason", F.struct(*rules.raw_columns).alias("row")
    )
    # Use the inline generator because a filter would parse each row twice.
    candidates = (
        validate_rows(flagged, rules, fx_rates)
        .select(F.inline(F.when(is_candidate, F.array(candidate))))
        .groupBy(id_column, "reject_reason", "row")
        .agg(F.count("*").alias("copies"))
    )
    retained_rows = candidates.groupBy(id_column).agg(
        F.min(F.when(F.isnull("reject_reason"), F.col("row"))).alias("standing_row"),
        F.sum("copies").alias("occurrences"),
    )
    dedup_reason = F.when(
        F.col("row") == F.col("standing_row"), EXACT_REPEAT
    ).otherwise(ID_CONFLICT)
    joined = lookup_join(candidates, retained_rows, id_column)
    return joined.filter("reject_reason IS NOT NULL OR occurrences > 1").select(
        empty_to_null(F.col(id_column)).alias("record_id"),
        F.coalesce("reject_reason", dedup_reason).alias("reason"),
        "copies",
        *[
            empty_to_null(F.col(f"row.raw_{column}")).alias(column)
            for column in rules.columns
        ],
    )


@built_once
def _parsed_columns(rules: CleaningRules) -> list[Column]:
    columns = {f"raw_{column}": null_to_empty(column) for column in rules.columns}
    columns[rules.id_column] = F.trim(null_to_empty(rules.id_column))
    columns |= {column: parse_date(column) for column in rules.required_dates}
    if rules.amount:
        columns |= {
            rules.amount: parse_amount(rules.amount),
            "currency": clean_code("currency"),
        }
    return [expr.alias(name) for name, expr in columns.items()]


@built_once
def _reject_reason(rules: CleaningRules) -> Column:
    has_missing_value = any_of(
        F.trim(raw_col(column)) == "" for column in rules.required
    )
    has_invalid_date = any_of(map(F.isnull, rules.required_dates))
    reason = F.when(has_missing_value, "MISSING_VALUE").when(
        has_invalid_date, "BAD_DATE"
    )
    if rules.amount:
        reason = reason.when(F.isnull("rate_to_usd"), "UNKNOWN_CURRENCY")
        reason = reason.when(F.isnull(rules.usd_column), "BAD_AMOUNT")
    return reason


@built_once
def _min_row(rules: CleaningRules) -> Column:
    is_invalid = F.isnotnull("reject_reason").alias("is_invalid")
    return F.min(F.struct(is_invalid, *rules.raw_columns, *rules.parsed_columns)).alias(
        "row"
    )


@built_once
def _parsed_if_valid(rules: CleaningRules) -> Column:
    """Emit the id and parsed columns for valid rows only. A filter would parse each row twice."""
    parsed = F.struct(rules.id_column, *rules.parsed_columns)
    return F.inline(F.when(F.isnull("reject_reason"), F.array(parsed)))


@built_once
def _silver_columns(rules: CleaningRules) -> list[Column]:
    flags = concat_flags(rules.flags())
    return [
        *map(F.col, rules.values()),
        flags.alias("data_quality_flags"),
        flags.isNotNull().alias("is_dq_flagged"),
    ]


def _label(column: str) -> Column:
    return to_label(raw_col(column), policy.VOCABULARIES[column])


def _is_unknown(column: str) -> Column:
    return F.col(column) == policy.UNKNOWN


@built_once
def _account_values() -> dict[str, Column]:
    return {
        "account_id": F.col("account_id"),
        "account_name": clean_text(raw_col("account_name")),
        "cost_center": clean_code(raw_col("cost_center")),
        "department": clean_text(raw_col("department")),
    }


@built_once
def _vendor_values() -> dict[str, Column]:
    terms = clean_code(raw_col("payment_terms"))
    term_days_map = F.map_from_arrays(
        F.lit(list(policy.TERM_DAYS)), F.lit(list(policy.TERM_DAYS.values()))
    )
    return {
        "vendor_id": F.col("vendor_id"),
        "vendor_name": company_name(raw_col("vendor_name")),
        "category": _label("category"),
        "region": _label("region"),
        "payment_terms": null_to_unknown(terms),
        "payment_terms_days": F.try_element_at(term_days_map, terms),
        "currency": clean_code(raw_col("currency")),
        "creation_date": parse_date(raw_col("creation_date")),
        "last_update_date": parse_date(raw_col("last_update_date")),
    }


def _vendor_flags() -> dict[str, Column]:
    return {
        "MISSING_PAYMENT_TERMS": raw_col("payment_terms") == "",
        "MISSING_REGION": raw_col("region") == "",
        "UNMAPPED_CATEGORY": _is_unknown("category") & (raw_col("category") != ""),
        "UNPARSEABLE_CREATION_DATE": F.isnull("creation_date"),
        "UNPARSEABLE_LAST_UPDATE_DATE": F.isnull("last_update_date"),
    }


@built_once
def _order_values() -> dict[str, Column]:
    return {
        "po_id": F.col("po_id"),
        "vendor_id": clean_text(raw_col("vendor_id")),
        "po_date": F.col("po_date"),
        "po_amount": F.col("po_amount"),
        "currency": clean_code(raw_col("currency")),
        "po_amount_usd": F.col("po_amount_usd"),
        "goods_receipt_date": parse_date(raw_col("goods_receipt_date")),
        "po_status": _label("po_status"),
    }


def _order_flags() -> dict[str, Column]:
    return {
        "NO_GOODS_RECEIPT": raw_col("goods_receipt_date") == "",
        "GR_BEFORE_PO_DATE": F.col("goods_receipt_date") < F.col("po_date"),
        "UNMAPPED_PO_STATUS": _is_unknown("po_status"),
        "NON_POSITIVE_AMOUNT": F.col("po_amount") <= 0,
    }


@built_once
def _invoice_values() -> dict[str, Column]:
    return {
        "invoice_id": F.col("invoice_id"),
        "vendor_id": clean_text(raw_col("vendor_id")),
        "po_id": clean_text(raw_col("po_id")),
        "gl_account_id": clean_text(raw_col("gl_account_id")),
        "invoice_date": F.col("invoice_date"),
        "due_date": F.col("due_date"),
        "amount": F.col("amount"),
        "currency": clean_code(raw_col("currency")),
        "amount_usd": F.col("amount_usd"),
        "status": _label("status"),
    }


def _invoice_flags() -> dict[str, Column]:
    return {
        "NON_PO_SPEND": F.isnull("po_id"),
        "DUE_BEFORE_INVOICE": F.col("due_date") < F.col("invoice_date"),
        "UNMAPPED_STATUS": _is_unknown("status"),
        "NON_POSITIVE_AMOUNT": F.col("amount") <= 0,
    }


@built_once
def _payment_values() -> dict[str, Column]:
    return {
        "payment_id": F.col("payment_id"),
        "invoice_id": clean_text(raw_col("invoice_id")),
        "payment_date": F.col("payment_date"),
        "amount_paid": F.col("amount_paid"),
        "currency": clean_code(raw_col("currency")),
        "amount_paid_usd": F.col("amount_paid_usd"),
        "payment_method": _label("payment_method"),
    }


def _payment_flags() -> dict[str, Column]:
    return {
        "UNMAPPED_PAYMENT_METHOD": _is_unknown("payment_method"),
        "NON_POSITIVE_AMOUNT": F.col("amount_paid") <= 0,
    }


ACCOUNTS = CleaningRules(EXTRACT_COLUMNS["raw_gl_accounts"], _account_values)
VENDORS = CleaningRules(
    EXTRACT_COLUMNS["raw_vendors"],
    _vendor_values,
    _vendor_flags,
    optional=(
        "category",
        "region",
        "payment_terms",
        "creation_date",
        "last_update_date",
    ),
)
ORDERS = CleaningRules(
    EXTRACT_COLUMNS["raw_purchase_orders"],
    _order_values,
    _order_flags,
    optional=("goods_receipt_date", "po_status"),
    required_dates=("po_date",),
    amount="po_amount",
)
INVOICES = CleaningRules(
    EXTRACT_COLUMNS["raw_invoices"],
    _invoice_values,
    _invoice_flags,
    optional=("po_id", "status"),
    required_dates=("invoice_date", "due_date"),
    amount="amount",
)
PAYMENTS = CleaningRules(
    EXTRACT_COLUMNS["raw_payments"],
    _payment_values,
    _payment_flags,
    optional=("payment_method",),
    required_dates=("payment_date",),
    amount="amount_paid",
)

RULES = {
    "raw_gl_accounts": ACCOUNTS,
    "raw_vendors": VENDORS,
    "raw_vendors_update": VENDORS,
    "raw_purchase_orders": ORDERS,
    "raw_invoices": INVOICES,
    "raw_payments": PAYMENTS,
}
