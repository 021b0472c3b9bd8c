"""Schemas, paths and readers for the input tables. Schemas are always explicit, never inferred."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_VENDOR_HEADER = "vendor_id,vendor_name,category,region,payment_terms,currency,creation_date,last_update_date"

# Header lines of the six extracts. All columns are strings, and the first is the row ID.
EXTRACT_HEADERS = {
    "raw_gl_accounts": "account_id,account_name,cost_center,department",
    "raw_vendors": _VENDOR_HEADER,
    "raw_vendors_update": _VENDOR_HEADER,
    "raw_purchase_orders": (
        "po_id,vendor_id,po_date,po_amount,currency,goods_receipt_date,po_status"
    ),
    "raw_invoices": (
        "invoice_id,vendor_id,po_id,gl_account_id,invoice_date,due_date,amount,currency,status"
    ),
    "raw_payments": "payment_id,invoice_id,payment_date,amount_paid,currency,payment_method",
}
EXTRACT_COLUMNS = {
    name: tuple(header.split(",")) for name, header in EXTRACT_HEADERS.items()
}


def _all_string_schema(extract_name: str) -> str:
    return ", ".join(f"{column} string" for column in EXTRACT_COLUMNS[extract_name])


SCHEMAS = {
    **{name: _all_string_schema(name) for name in EXTRACT_COLUMNS},
    "raw_vendors_later": f"{_all_string_schema('raw_vendors')}, extract_no int",
    "invoice_feed": f"feed_seq bigint, sent_at timestamp_ntz, {_all_string_schema('raw_invoices')}",
    "invoice_file_lines": "source_file string, line_no bigint, line_text string",
    "fx_rates": "currency_code string, rate_to_usd decimal(12,6), rate_basis string",
    "budget_lines": "budget_line_id bigint, department string, budget_usd decimal(15,2)",
    "legacy_vendor_versions": (
        "vendor_key bigint, vendor_id string, category string, payment_terms string, "
        "effective_start_date date, effective_end_date date, is_current boolean, version_number int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_extracts(
    spark: SparkSession, data_dir: str, names: Iterable[str] = EXTRACT_COLUMNS
) -> dict[str, DataFrame]:
    """Read the given raw extracts (all six by default) into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as load totals, via Arrow so it needs no Python worker."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(fields)), fields
    )
