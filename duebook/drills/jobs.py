"""Job that generates a synthetic delivery from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.drills.rehearsal import build_synthetic_delivery
from duebook.layers.books import Books
from duebook.plans import bronze_load
from duebook.policy import AS_OF
from duebook.sources.tables import read_table
from duebook.sources.warehouse import Warehouse


def rehearsal_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Write CSV extracts with injected defects to ``staging`` and return the expected findings.

    The delivery contains every clean document and vendor, and can be used as normal refresh input.
    The control totals that the refresh must reproduce are written to ``audit/planted_totals``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    books = Books.open(spark, data_dir, narrow=True)
    extracts, ground_truth, control_totals = build_synthetic_delivery(
        books, as_of, seed
    )
    bronze_load.stage(
        warehouse, {**extracts, "fx_rates": read_table(spark, data_dir, "fx_rates")}
    )
    expected_findings, _ = warehouse.publish_all(
        {
            ("audit", "planted_findings"): ground_truth,
            ("audit", "planted_totals"): control_totals,
        }
    )
    return expected_findings
