"""The whole job from CSV files to reports: resuming, exporting, the exit gate, the command line."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from duebook import cli
from duebook.catalog import JOBS
from duebook.plans import jobs
from tests.support import (
    account,
    invoice,
    order,
    settings,
    vendor,
)


def read_exported_rows(warehouse, area, name):
    """An export as a spreadsheet user gets it: its files in name order, read by another parser."""
    rows = []
    for path in sorted(Path(warehouse.root, area, name).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_the_command_line_reports_as_of_today():
    assert cli._parser().parse_args(["refresh", "in", "out"]).as_of == date.today()


def test_the_catalogue_describes_every_job():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [job for job in JOBS if f"| `{job}` |" not in catalogue] == []
