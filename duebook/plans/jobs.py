"""Entry points that run each load from a directory of raw tables.

Jobs write under ``warehouse_dir``, defaulting to a new directory in the session's shared directory,
and return the stored data. Fact, view and export loads reuse the warehouse's existing dimensions,
so vendor history is preserved.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.concurrency import run_concurrently
from duebook.controls.integrity import documents_per_day
from duebook.dashboard import views
from duebook.functions.money import null_to_zero
from duebook.layers import dimensions, facts, silver
from duebook.layers.books import Books
from duebook.layers.bronze import select_business_columns, validate_lines
from duebook.operators.sets import union_by_name
from duebook.plans import bronze_load, exports, gold_load, silver_load, vendor_history
from duebook.plans.exit_gate import run_gate
from duebook.plans.load_log import sign_off
from duebook.plans.refresh import refresh
from duebook.policy import AS_OF, CALENDAR_END, CALENDAR_START
from duebook.sources.delivery import Delivery
from duebook.sources.tables import EXTRACT_COLUMNS, read_extracts, read_table
from duebook.sources.warehouse import Warehouse

_LINEAGE_METRICS = ("source_files", "first_source_file", "loaded_at")


def bronze_load_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    row_bounds: bronze_load.RowBounds = bronze_load.NOT_EMPTY,
) -> DataFrame:
    """Stage the six extracts as CSV, land them in Bronze, and verify that no value changed."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = _land_extracts(warehouse, data_dir)
    audits = bronze_load.audit(
        warehouse, extracts, row_by_row=True, row_bounds=row_bounds
    )
    return sign_off(warehouse, "bronze", audits).drop(*_LINEAGE_METRICS)


def bronze_lineage_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the row counts, source files and load times of each Bronze table.

    The six extracts are landed first only if the warehouse has no Bronze layer yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(warehouse.table("bronze", name).exists() for name in EXTRACT_COLUMNS):
        _land_extracts(warehouse, data_dir)
    return bronze_load.lineage(warehouse)


def bronze_file_acceptance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each delivered invoice file and accept or reject it for loading."""
    lines = validate_lines(read_table(spark, data_dir, "invoice_file_lines"))
    return bronze_load.accept_invoice_files(Warehouse(spark, warehouse_dir), lines)


def bronze_load_invoice_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the accepted invoice files into Bronze, recording each row's source file and line."""
    lines = validate_lines(read_table(spark, data_dir, "invoice_file_lines"))
    return bronze_load.load_invoice_files(Warehouse(spark, warehouse_dir), lines)


def silver_vendors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean both vendor extracts with the same rules; ``extract_no`` identifies the source."""
    tables = _load_silver(
        spark, data_dir, warehouse_dir, "raw_vendors", "raw_vendors_update"
    )
    return union_by_name(
        table.select(F.lit(extract_no).alias("extract_no"), "*")
        for extract_no, table in enumerate(tables, start=1)
    )


def silver_purchase_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the purchase orders and flag receipt and amount problems."""
    return _load_silver(spark, data_dir, warehouse_dir, "raw_purchase_orders")[0]


def silver_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the invoices, deduplicating reloaded rows but keeping suspected duplicate billings."""
    return _load_silver(spark, data_dir, warehouse_dir, "raw_invoices")[0]


def silver_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the payments and flag anomalous payment methods and amounts."""
    return _load_silver(spark, data_dir, warehouse_dir, "raw_payments")[0]


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every raw row rejected from Silver, so that no amounts are silently dropped."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = read_extracts(spark, data_dir)
    fx_rates = read_table(spark, data_dir, "fx_rates")
    jobs = [
        partial(silver_load.quarantine, warehouse, name, extract, fx_rates)
        for name, extract in extracts.items()
    ]
    return silver_load.quarantine_list(
        dict(zip(extracts, run_concurrently(spark, jobs)))
    )


def silver_load_all(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean all six extracts into Silver, and account for every row that was removed."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = read_extracts(spark, data_dir)
    silver_load.count_unreadable_dates(warehouse, extracts)
    silver_load.load(warehouse, extracts, read_table(spark, data_dir, "fx_rates"))
    return sign_off(warehouse, "silver", silver_load.audit(warehouse, extracts))


def dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension and return it with the document count for each day."""
    calendar = gold_load.load_calendar(Warehouse(spark, warehouse_dir), start, end)
    document_counts = documents_per_day(Books.open(spark, data_dir))
    return calendar.join(document_counts, "full_date", "left").select(
        *calendar.columns, null_to_zero("fact_rows").alias("fact_rows")
    )


def dim_gl_account(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the account master and overwrite the account dimension with it."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = read_extracts(spark, data_dir, ["raw_gl_accounts"])
    (accounts,) = silver_load.load(warehouse, extracts).values()
    return gold_load.load_accounts(warehouse, accounts)


def dim_vendor_initial_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the SCD2 vendor dimension from the first extract."""
    vendors = Books.open(spark, data_dir)["raw_vendors"]
    return vendor_history.load_initial(Warehouse(spark, warehouse_dir), vendors)


def dim_vendor_change_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the merge of the second vendor extract without modifying the dimension.

    The number of vendors per change type is stored as ``audit/vendor_change_counts``.
    """
    books = Books.open(spark, data_dir)
    initial_versions = dimensions.build_initial_vendor_versions(books["raw_vendors"])
    changes = dimensions.vendor_changes(initial_versions, books["raw_vendors_update"])
    counts = changes.groupBy("change_type").agg(
        F.count("*").alias("vendors"), F.count_if("will_apply").alias("to_apply")
    )
    Warehouse(spark, warehouse_dir).publish("audit", "vendor_change_counts", counts)
    return changes


def dim_vendor_scd2_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the first vendor extract, then apply the second as an SCD2 merge."""
    return vendor_history.load(
        Warehouse(spark, warehouse_dir), Books.open(spark, data_dir)
    )


def dim_vendor_extract_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the later vendor extracts in order, resuming where the previous run stopped."""
    warehouse = Warehouse(spark, warehouse_dir)
    vendor_history.stored_or_loaded(warehouse, Books.open(spark, data_dir))
    versions = vendor_history.replay(warehouse, _clean_later_vendors(spark, data_dir))
    return versions.drop("data_quality_flags")


def fact_purchase_order(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the purchase order fact, assigning the vendor version effective on each order date."""
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir)
    versions = vendor_history.stored_or_loaded(warehouse, books)
    return gold_load.load_orders(warehouse, books.orders, versions)


def fact_invoice(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the invoice fact with its vendor and account keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir)
    versions, accounts = gold_load.lookup_dimensions(warehouse, books)
    return gold_load.load_invoices(warehouse, books.invoices, versions, accounts)


def fact_payment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the payment fact with days to pay and days late."""
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir)
    versions = vendor_history.stored_or_loaded(warehouse, books)
    keyed_invoices = facts.assign_vendor_version(
        books.invoices, versions, "invoice_date"
    )
    return gold_load.load_payments(warehouse, books.payments, keyed_invoices)


def fact_invoice_rebind(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the later vendor extracts, then re-key invoices whose vendor version changed.

    The invoice fact is loaded first if it does not exist yet.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("gold", "fact_invoice").exists():
        fact_invoice(spark, data_dir, warehouse.root)
    vendor_history.replay(warehouse, _clean_later_vendors(spark, data_dir))
    return gold_load.rebind_invoices(warehouse)


def gold_load_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema and reconcile each fact's row count and amounts against Silver."""
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir).materialized(
        "raw_invoices", "raw_payments", "raw_purchase_orders"
    )
    gold_load.load(warehouse, books)
    return sign_off(warehouse, "gold", gold_load.audit_facts(warehouse, books))


def view_duplicate_pairs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the invoice fact and publish the view of suspected duplicate pairs over it."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_invoice(spark, data_dir, warehouse.root)
    return _publish_view(warehouse, views.DUPLICATE_PAIRS_VIEW)


def view_three_way_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order and invoice facts and publish the three-way match view over them."""
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir)
    versions, accounts = gold_load.lookup_dimensions(warehouse, books)
    run_concurrently(
        spark,
        [
            partial(
                gold_load.load_invoices, warehouse, books.invoices, versions, accounts
            ),
            partial(gold_load.load_orders, warehouse, books.orders, versions),
        ],
    )
    return _publish_view(warehouse, views.THREE_WAY_MATCH_VIEW)


def export_gold_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema, export its six tables as sorted CSV, and return read-back metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    gold_load.load(
        warehouse, Books.open(spark, data_dir, narrow=True), keep_dimensions=True
    )
    return sign_off(warehouse, "export", exports.export_gold(warehouse))


def export_reports_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the star schema, export the six standard reports as CSV, and return control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = gold_load.load(
        warehouse, Books.open(spark, data_dir, narrow=True), keep_dimensions=True
    )
    exports.release_reports(warehouse, exports.build_reports(warehouse, star, as_of))
    return warehouse.publish("audit", "report_totals", exports.report_totals(warehouse))


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stage the raw tables as a CSV delivery and run a full refresh from it."""
    warehouse = Warehouse(spark, warehouse_dir)
    return refresh(
        spark, _stage_delivery(warehouse, data_dir).folder, warehouse.root, as_of
    )


def warehouse_exit_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load all three layers without stopping, then release reports if the quality gate passes."""
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = _stage_delivery(warehouse, data_dir)
    bronze_tables = bronze_load.load(warehouse, delivery.read())
    silver_load.load(warehouse, bronze_tables, delivery.fx_rates())
    gold_load.load(warehouse, Books.from_silver(warehouse))
    return run_gate(warehouse, delivery.folder, as_of)


def _publish_view(warehouse: Warehouse, name: str) -> DataFrame:
    view_df = exports.build_views(warehouse, Books.from_star(warehouse), [name])[name]
    exports.register_view(warehouse, name)
    return view_df.drop(*views.JOIN_KEYS)


def _land_extracts(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """Load the raw tables into Bronze via staged CSV and return the originals for comparison."""
    extracts = read_extracts(warehouse.spark, data_dir)
    bronze_load.load(warehouse, bronze_load.stage(warehouse, extracts).read())
    return extracts


def _stage_delivery(warehouse: Warehouse, data_dir: str) -> Delivery:
    tables = read_extracts(warehouse.spark, data_dir, [*EXTRACT_COLUMNS, "fx_rates"])
    return bronze_load.stage(warehouse, tables)


def _load_silver(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *names: str
) -> list[DataFrame]:
    has_amounts = any(silver.RULES[name].amount for name in names)
    fx_rates = read_table(spark, data_dir, "fx_rates") if has_amounts else None
    extracts = read_extracts(spark, data_dir, names)
    silver_tables = silver_load.load(
        Warehouse(spark, warehouse_dir), extracts, fx_rates
    )
    return [select_business_columns(table) for table in silver_tables.values()]


def _clean_later_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    later_extracts = read_table(spark, data_dir, "raw_vendors_later")
    return silver.clean(later_extracts, silver.VENDORS, per=["extract_no"])
