"""Tests for bronze CSV ingestion. The corrupted files and edge-case values are synthetic."""

import re
from itertools import product
from pathlib import Path

import pytest

from duebook.plans import jobs
from duebook.sources.csv_files import is_valid_record, read_csv
from duebook.sources.tables import EXTRACT_HEADERS, SCHEMAS
from tests.support import account, create_df, collect_dict, collect_rows, settings

TABLE_NAME = "raw_gl_accounts"
HEADER = EXTRACT_HEADERS[TABLE_NAME]

EDGE_CASE_VALUES = [
    " padded ",
    "a,b",
    '"',
    '""',
    'x"y',
    "\\",
    '\\"',
    "\t",
    "#",
    "\\N",
    "é商😀",
    "a\0b",
]
LINE_BREAKS = ["a\nb", "a\rb", "a\r\nb", "\n", '"\n"', "\n\n#"]


def write_csv_file(directory: Path, text: str, file_name: str = "accounts.csv") -> Path:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(text.encode())
    return directory / file_name


def test_multiline_records_keep_physical_line_numbers_across_splits(spark, tmp_path):
    records = "".join(f'{line},"a\n\nb ""c""",c,d\n' for line in range(2, 200, 3))
    path = str(write_csv_file(tmp_path, f"{HEADER}\n{records}"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "230"}):
        df = read_csv(spark, path, SCHEMAS[TABLE_NAME])
    expected = [(line, str(line), 'a\n\nb "c"') for line in range(2, 200, 3)]
    assert (
        collect_rows(df, "_file_row_number", "account_id", "account_name") == expected
    )


def test_record_validation_matches_csv_grammar_for_quoted_and_unquoted_lines(spark):
    lines = [
        "".join(chars)
        for length in range(6)
        for chars in product('a,"\n', repeat=length)
    ]
    df = create_df(spark, [(line,) for line in [*lines, None]], "line string")
    for num_fields in (1, 2, 3):
        pattern = re.compile(",".join(['("([^"]|"")*"|[^,"]*)'] * num_fields))
        actual = collect_dict(
            df.withColumn("sound", is_valid_record("line", num_fields)), "line", "sound"
        )
        assert actual == {None: None} | {
            line: bool(pattern.fullmatch(line)) for line in lines
        }


def test_reports_rejected_invoice_files_and_quarantines_bad_lines(
    spark, awkward_dir, warehouse
):
    first_run_df = jobs.bronze_load_invoice_files(spark, awkward_dir, warehouse.root)
    rerun_df = jobs.bronze_load_invoice_files(spark, awkward_dir, warehouse.root)
    assert collect_rows(rerun_df.drop("load_ts")) == collect_rows(
        first_run_df.drop("load_ts")
    )
    assert rerun_df.select("load_ts").dropna().distinct().count() == 1

    rejected_df = warehouse.read("exceptions", "refused_invoice_files")
    rejected_files = collect_dict(rejected_df, "source_file", "verdict")
    bad_lines = warehouse.read("quarantine", "invoice_file_lines").collect()
    assert set(rejected_files.values()) == {"BAD_HEADER", "BAD_RECORD"}
    assert {line.source_file for line in bad_lines} == set(rejected_files)
    assert not {row.source_file for row in rerun_df.collect()} & set(rejected_files)
