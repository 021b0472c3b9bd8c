"""The warehouse directory for job outputs, laid out as ``<root>/<area>/<table>``."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duebook.concurrency import run_concurrently
from duebook.sources.store import ExportedTable, StoredTable
from duebook.sources.workspace import new_folder_path

# Areas consumed by spreadsheets and dashboards use CSV; all others use Parquet.
_CSV_AREAS = ("export", "report")


class Warehouse:
    """Run-scoped access to the tables stored under a root directory.

    ``root`` defaults to a new path under the session's shared directory. Pass the ``run_id`` of an
    interrupted run to resume it without recomputing the tables it already published.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ):
        self.spark = spark
        self.root = root or new_folder_path(spark)
        self.run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"

    def table(self, area: str, name: str) -> StoredTable:
        """Return a handle to a table, whether or not it has been written yet."""
        table_dir = f"{self.root}/{area}/{name}"
        if area in _CSV_AREAS:
            return ExportedTable(
                self.spark, table_dir, f"{self.root}/history/{area}/{name}"
            )
        return StoredTable(self.spark, table_dir)

    def read(self, area: str, name: str) -> DataFrame:
        """Read a table's current snapshot."""
        return self.table(area, name).read()

    def publish(
        self,
        area: str,
        name: str,
        source: DataFrame | Callable[[], DataFrame],
        **options: Any,
    ) -> DataFrame:
        """Overwrite a table at most once per run and return the stored rows.

        If the DataFrame is expensive to plan, pass ``source`` as a callable so that a resumed run
        can skip building it. ``options`` are forwarded to :meth:`StoredTable.replace`.
        """
        table = self.table(area, name)
        if self.is_published(area, name):
            return table.read()
        return table.replace(
            source() if callable(source) else source, self.run_id, **options
        )

    def publish_all(
        self, tables: Mapping[tuple[str, str], DataFrame]
    ) -> list[DataFrame]:
        """Publish independent tables concurrently. ``tables`` is keyed by ``(area, name)``."""
        jobs = [
            partial(self.publish, area, name, df) for (area, name), df in tables.items()
        ]
        return run_concurrently(self.spark, jobs)

    def is_published(self, area: str, name: str) -> bool:
        """Check whether the table's latest write was committed by this run."""
        return self.table(area, name).labels()[-1:] == [self.run_id]
