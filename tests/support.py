"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook.controls.layer_audits import Audit
from duebook.layers.books import Books
from duebook.sources import files
from duebook.sources.tables import EXTRACT_COLUMNS, SCHEMAS, create_literal_df
from duebook.sources.warehouse import Warehouse
from duebook.sql_definitions import get_definition

FX_RATES = [
    {"currency_code": "USD", "rate_to_usd": Decimal("1")},
    {"currency_code": "EUR", "rate_to_usd": Decimal("1.115")},
    {"currency_code": "SEK", "rate_to_usd": Decimal("0.098263")},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,6)": pa.decimal128(12, 6),
    "decimal(15,2)": pa.decimal128(15, 2),
}


def account(account_id: str = "A1", **values: str | None) -> dict:
    defaults = {"account_name": "Steel", "cost_center": "C1", "department": "Plant"}
    return {"account_id": account_id, **defaults, **values}


def vendor(vendor_id: str = "V1", **values: str | int | None) -> dict:
    defaults = {
        "vendor_name": f"Maker {vendor_id}",
        "category": "Logistics",
        "region": "EMEA",
        "payment_terms": "NET30",
        "currency": "USD",
        "creation_date": "2020-01-01",
        "last_update_date": "2020-01-01",
    }
    return {"vendor_id": vendor_id, **defaults, **values}


def order(po_id: str = "O1", **values: str | None) -> dict:
    defaults = {
        "vendor_id": "V1",
        "po_date": "2026-01-01",
        "po_amount": "100.00",
        "currency": "USD",
        "goods_receipt_date": "2026-01-05",
        "po_status": "Closed",
    }
    return {"po_id": po_id, **defaults, **values}


def invoice(invoice_id: str = "I1", **values: object) -> dict:
    defaults = {
        "vendor_id": "V1",
        "po_id": "O1",
        "gl_account_id": "A1",
        "invoice_date": "2026-01-10",
        "due_date": "2026-02-09",
        "amount": "100.00",
        "currency": "USD",
        "status": "Unpaid",
    }
    return {"invoice_id": invoice_id, **defaults, **values}


def payment(payment_id: str = "P1", **values: str | None) -> dict:
    defaults = {
        "invoice_id": "I1",
        "payment_date": "2026-02-09",
        "amount_paid": "100.00",
        "currency": "USD",
        "payment_method": "ACH",
    }
    return {"payment_id": payment_id, **defaults, **values}


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_literal_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def create_books(spark: SparkSession, **extracts: Iterable[Mapping]) -> Books:
    """Create Books with cleaned tables from the given raw rows. Omitted extracts are empty."""
    raw_dfs = {
        name: create_raw_df(spark, name, extracts.get(name, ()))
        for name in EXTRACT_COLUMNS
    }
    return Books.from_extracts(raw_dfs, create_raw_df(spark, "fx_rates", FX_RATES))


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write the input tables to a data directory and return its path.

    Omitted tables are empty, except for fx_rates. A table passed as None has no files.
    """
    for name, rows in (
        dict.fromkeys(SCHEMAS, ()) | {"fx_rates": FX_RATES} | tables
    ).items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        if rows is not None:
            write_parquet(table_dir / "rows.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    pairs = collect_rows(df, key_column, value_column)
    assert len(pairs) == len(dict(pairs)), f"{key_column} is not unique"
    return dict(pairs)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats use a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the named SQL definition."""
    columns, rows = run_sql(data_dir, get_definition(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def failed_checks(audits: Iterable[Audit]) -> set[str]:
    return {
        outcome.check
        for audit in audits
        for outcome in audit.outcomes
        if not outcome.passed
    }


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(
    warehouse: Warehouse, table: str, label: str = ""
) -> Iterator[None]:
    """Simulate a job crash after a table's files are written but before they are published."""
    original_write_text = files.write_text

    def write_or_raise(spark: SparkSession, folder: str, name: str, text: str) -> None:
        if folder.startswith(f"{warehouse.root}/{table}/") and label in name:
            raise Stop(table)
        original_write_text(spark, folder, name, text)

    with patch.object(files, "write_text", write_or_raise):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame with one scan and no shuffle, and return the number of rows scanned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
