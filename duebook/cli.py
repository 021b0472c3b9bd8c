"""Run the warehouse refresh, its quality gate, or a single job. Exits with 1 if a control fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from duebook.catalog import JOBS
from duebook.controls.outcomes import ControlFailure
from duebook.plans import exports
from duebook.plans.exit_gate import run_gate
from duebook.plans.load_log import sign_off
from duebook.plans.refresh import refresh
from duebook.reports.standard import STANDARD_REPORTS
from duebook.session import build_session
from duebook.sources.delivery import Delivery
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(options)
    except ControlFailure as exc:
        log.error("%s", exc)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    gate_parser = add_command("gate", _run_quality_gate)
    gate_parser.add_argument(
        "--strict", action="store_true", help="let faults of the source block too"
    )
    for subparser in (refresh_parser, gate_parser):
        subparser.add_argument("input_dir", help="the folder with the CSV extracts")
        subparser.add_argument("warehouse_dir")
    add_command("export", _export).add_argument("warehouse_dir")
    convert_parser = add_command("convert", _convert)
    convert_parser.add_argument("input_dir", help="the folder with the CSV extracts")
    convert_parser.add_argument(
        "data_dir", help="a new folder for the raw Parquet tables"
    )
    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="raw Parquet tables or, for a report, a loaded warehouse"
    )
    run_parser.add_argument(
        "warehouse_dir", help="the result goes to results/<job> below it"
    )
    for subparser in (refresh_parser, gate_parser, run_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="today by default",
        )
    return parser


def _refresh(options: argparse.Namespace) -> None:
    """Load the CSV extracts through Bronze, Silver and Gold, and write the six reports."""
    summary_df = refresh(
        build_session(), options.input_dir, options.warehouse_dir, options.as_of
    )
    _show(summary_df.orderBy("layer", "table_name"))
    _print_table_paths(
        Warehouse(summary_df.sparkSession, options.warehouse_dir),
        "report",
        STANDARD_REPORTS,
    )


def _run_quality_gate(options: argparse.Namespace) -> None:
    """Run all quality checks on a loaded warehouse, and release its reports if they pass."""
    warehouse = Warehouse(build_session(), options.warehouse_dir)
    checks = run_gate(warehouse, options.input_dir, options.as_of, options.strict)
    _show(
        checks.orderBy(
            checks["result"] == "PASS", "result", "layer", "subject", "check_name"
        )
    )
    if not checks.first().released:
        raise ControlFailure("a blocking check failed; the reports were not released")
    _print_table_paths(warehouse, "report", STANDARD_REPORTS)


def _export(options: argparse.Namespace) -> None:
    """Export the Gold tables of a loaded warehouse as CSV."""
    warehouse = Warehouse(build_session(), options.warehouse_dir)
    _show(sign_off(warehouse, "export", exports.export_gold(warehouse)))
    _print_table_paths(warehouse, "export", exports.GOLD_TABLES)


def _convert(options: argparse.Namespace) -> None:
    """Convert the CSV extracts to the raw Parquet tables that individual jobs read."""
    Delivery(build_session(), options.input_dir).to_parquet(options.data_dir)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a directory of raw tables and write its result."""
    spark, job = build_session(), JOBS[options.job]
    cli_kwargs = {"warehouse_dir": options.warehouse_dir, "as_of": options.as_of}
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in cli_kwargs.items()
        if value and name in job_params
    }
    table = Warehouse(spark, options.warehouse_dir).table("results", options.job)
    _show(table.replace(job(spark, options.data_dir, **job_kwargs)))
    print(*table.folders())


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _print_table_paths(
    warehouse: Warehouse, area: str, table_names: Iterable[str]
) -> None:
    for name in table_names:
        print(*warehouse.table(area, name).folders())
