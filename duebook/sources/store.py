"""File-based tables with atomic commits.

Each write goes to a new subdirectory and is committed by a small marker file. As a result, a failed
write leaves the previous state readable, a table can be overwritten from its own rows, and a
DataFrame keeps reading the same snapshot. No data is ever deleted.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import files
from duebook.sources.csv_files import CSV_OPTIONS

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_WRITE_NAME = re.compile(r"(\d+)\.(replace|append|merge)\.([\w-]+)\.\w+")
# Compact this many directories into one when each covers the same number of appends.
_FOLDERS_PER_MERGE = 8


class _Write(NamedTuple):
    number: int
    mode: str
    label: str
    name: str


class StoredTable:
    """A single-writer table backed by a directory of Parquet or CSV files.

    Each write has a label, such as a run or batch ID, that lets a restarted job identify the
    writes it has already committed.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format]
        self._markers = f"{path}/_published"

    def labels(self) -> list[str]:
        """Return the labels of all committed overwrites and appends, oldest first."""
        return [write.label for write in self._writes() if write.mode != "merge"]

    def exists(self) -> bool:
        """Check whether any write has been committed."""
        return bool(self._writes())

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return self._folders_of(self._current())

    def superseded_folders(self) -> list[str]:
        """Return superseded data directories, which can be expired once they have no readers."""
        active = set(self._current())
        return [
            f"{self.path}/{write.name}"
            for write in self._writes()
            if write not in active
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot: the latest overwrite and all subsequent appends."""
        return self._load(self._current())

    def replace(
        self,
        df: DataFrame,
        label: str = "load",
        audit: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``audit`` validates the written rows before readers can see them (write-audit-publish).
        If it raises, the write is not committed.
        """
        return self._write(df, "replace", label, audit, partition_by)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` idempotently, keyed by ``label``, and return that label's stored rows."""
        for write in self._writes():
            if (write.mode, write.label) == ("append", label):
                return self._load([write])
        return self._write(df, "append", label)

    def compact(self) -> DataFrame:
        """Rewrite the current snapshot in one write to compact small files left by appends."""
        return self.replace(self.read(), "compaction")

    def merge_appends(self, sort_cols: Sequence[str]) -> None:
        """Run tiered compaction on the latest appends, sorting the output by ``sort_cols``.

        Appends are merged once enough accumulate, and merged writes are merged in the same way.
        Directory count and write amplification grow logarithmically with the number of appends.
        """
        while (
            len(latest := self._current()[-_FOLDERS_PER_MERGE - 1 :])
            > _FOLDERS_PER_MERGE
        ):
            if len({curr.number - prev.number for prev, curr in pairwise(latest)}) > 1:
                return
            # Label the merge with the sequence number of the last write that it does not include.
            self._write(
                self._load(latest[1:]).orderBy(*sort_cols),
                "merge",
                str(latest[0].number),
            )

    def _writes(self) -> list[_Write]:
        matches = map(
            _WRITE_NAME.fullmatch, files.list_names(self.spark, self._markers)
        )
        return sorted(_Write(int(m[1]), m[2], m[3], m[0]) for m in matches if m)

    def _current(self) -> list[_Write]:
        writes = self._writes()
        if not writes:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        active: list[_Write] = []
        for write in writes:
            if write.mode != "append":
                last_retained = int(write.label) if write.mode == "merge" else 0
                active = [prev for prev in active if prev.number <= last_retained]
            active.append(write)
        return active

    def _load(self, writes: list[_Write]) -> DataFrame:
        schema = files.read_text(self.spark, f"{self._markers}/{writes[-1].name}")
        return self._scan(self._folders_of(writes), schema)

    def _folders_of(self, writes: list[_Write]) -> list[str]:
        return [f"{self.path}/{write.name}" for write in writes]

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.options(**self._options).load(
            paths, self._format, schema
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        audit: Callable[[DataFrame], None] | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        sequence_number = max((write.number for write in self._writes()), default=0) + 1
        name = f"{sequence_number:06d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        if not _WRITE_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        write_dir = f"{self.path}/{name}"
        df.write.options(**self._options).save(
            write_dir, self._format, partitionBy=partition_by
        )
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        if audit is not None:
            audit(self._scan([write_dir], schema))
        write_dir = self._put_in_place(write_dir)
        files.write_text(self.spark, self._markers, name, schema)
        return self._scan([write_dir], schema)

    def _put_in_place(self, write_dir: str) -> str:
        """Return the final location of a finished write. Subclasses may move the data first."""
        return write_dir


class ExportedTable(StoredTable):
    """A CSV table with its current snapshot at a fixed path, for readers unaware of commit markers.

    The table is only ever overwritten. Each write is staged and audited in ``history_dir``, then
    swapped with the previous export. DataFrames read before the swap must be read again.
    """

    def __init__(self, spark: SparkSession, export_dir: str, history_dir: str):
        super().__init__(spark, history_dir, "csv")
        self._folder = export_dir

    def superseded_folders(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in sorted(names) if name.endswith(".before")
        ]

    def _folders_of(self, writes: list[_Write]) -> list[str]:
        return [self._folder]

    def _put_in_place(self, write_dir: str) -> str:
        if files.exists(self.spark, self._folder):
            files.move(self.spark, self._folder, f"{write_dir}.before")
        files.move(self.spark, write_dir, self._folder)
        return self._folder
