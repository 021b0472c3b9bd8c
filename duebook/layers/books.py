"""Access to the cleaned tables used by reports and controls, regardless of their source."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.concurrency import run_concurrently
from duebook.layers import dimensions, silver
from duebook.layers.bronze import select_business_columns
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize

# Maps each cleaned table to its Gold table.
STAR_TABLES = {
    "raw_gl_accounts": "dim_gl_account",
    "vendor_versions": "dim_vendor",
    "raw_purchase_orders": "fact_purchase_order",
    "raw_invoices": "fact_invoice",
    "raw_payments": "fact_payment",
}
# Date column of each document type. Fact tables are partitioned by that date's month (``MONTH``).
DOCUMENT_DATE_COLUMNS = {
    "raw_purchase_orders": "po_date",
    "raw_invoices": "invoice_date",
    "raw_payments": "payment_date",
}
MONTH = "_month"


def month_number(day: Column) -> Column:
    """Return a date's year and month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


class Books:
    """Cleaned tables keyed by extract name, plus the vendor versions. Each plan is built lazily."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, narrow: bool = False) -> "Books":
        """Read the stored star schema if it exists; otherwise clean the raw tables on the fly.

        Set ``narrow`` for reports that make a single pass over a few document columns.
        """
        warehouse = Warehouse(spark, data_dir)
        if warehouse.table("gold", "fact_invoice").exists():
            return cls.from_star(warehouse)

        def clean_table(name: str) -> DataFrame:
            raw_df = read_table(spark, data_dir, name)
            rules = silver.RULES[name]
            if name not in DOCUMENT_DATE_COLUMNS:
                return silver.clean(raw_df, rules)
            return silver.clean(
                raw_df, rules, read_table(spark, data_dir, "fx_rates"), narrow=narrow
            )

        return cls._deriving_versions(clean_table)

    @classmethod
    def from_extracts(
        cls,
        extracts: Mapping[str, DataFrame],
        fx_rates: DataFrame,
        narrow: bool = False,
    ) -> "Books":
        """Clean raw DataFrames on the fly. See :meth:`open` for ``narrow``."""

        def clean_table(name: str) -> DataFrame:
            raw_df, rules = extracts[name], silver.RULES[name]
            return silver.clean(
                raw_df, rules, fx_rates, narrow=narrow and name in DOCUMENT_DATE_COLUMNS
            )

        return cls._deriving_versions(clean_table)

    @classmethod
    def from_silver(cls, warehouse: Warehouse) -> "Books":
        """Read a stored Silver layer."""
        return cls._deriving_versions(
            lambda name: select_business_columns(warehouse.read("silver", name))
        )

    @classmethod
    def from_star(cls, warehouse: Warehouse) -> "Books":
        """Read a stored Gold layer. Each table is pinned to its snapshot at first access."""
        return cls(lambda name: warehouse.read("gold", STAR_TABLES[name]))

    @classmethod
    def _deriving_versions(
        cls, load_clean_table: Callable[[str], DataFrame]
    ) -> "Books":
        def load_table(name: str) -> DataFrame:
            if name != "vendor_versions":
                return load_clean_table(name)
            initial_versions = dimensions.build_initial_vendor_versions(
                books["raw_vendors"]
            )
            return dimensions.merge_vendor_extract(
                initial_versions, books["raw_vendors_update"]
            )

        books = cls(load_table)
        return books

    def __getitem__(self, name: str) -> DataFrame:
        return select_business_columns(self._table(name))

    def between(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Return documents in an inclusive date range, pruning month partitions of stored facts."""
        df = self._table(name)
        bounds = [F.lit(start_date), F.lit(end_date)]
        if MONTH in df.columns:
            df = df.filter(F.col(MONTH).between(*map(month_number, bounds)))
        return select_business_columns(
            df.filter(F.col(DOCUMENT_DATE_COLUMNS[name]).between(*bounds))
        )

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(name, self._load(name))
        return self._tables[name]

    def materialized(self, *names: str) -> "Books":
        """Return a copy with the named tables materialized, for jobs that read them repeatedly."""
        tables = [self[name] for name in names]
        jobs = [
            partial(materialize, table.drop(*silver.FLAG_COLUMNS)) for table in tables
        ]
        cached_tables = dict(zip(names, run_concurrently(tables[0].sparkSession, jobs)))
        return Books(
            lambda name: cached_tables[name] if name in cached_tables else self[name]
        )

    @property
    def accounts(self) -> DataFrame:
        return self["raw_gl_accounts"]

    @property
    def versions(self) -> DataFrame:
        return self["vendor_versions"]

    @property
    def orders(self) -> DataFrame:
        return self["raw_purchase_orders"]

    @property
    def invoices(self) -> DataFrame:
        return self["raw_invoices"]

    @property
    def payments(self) -> DataFrame:
        return self["raw_payments"]
