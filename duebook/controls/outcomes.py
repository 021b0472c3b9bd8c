"""Data quality control results and their enforcement."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from duebook.functions.money import TOTAL
from duebook.sources.tables import create_literal_df


@dataclass(frozen=True)
class ControlResult:
    """The observed and expected values of one metric for a ``subject``.

    A ``blocking`` control enforces a pipeline invariant. Non-blocking controls report source data
    issues without failing the load.
    """

    subject: str
    check: str
    observed: int | Decimal
    expected: int | Decimal = 0
    blocking: bool = True

    @property
    def passed(self) -> bool:
        return self.observed == self.expected

    @property
    def blocks(self) -> bool:
        return self.blocking and not self.passed

    @property
    def result(self) -> str:
        if self.passed:
            return "PASS"
        return "FAIL" if self.blocking else "WARN"

    def __str__(self) -> str:
        return (
            f"{self.subject}: {self.check} is {self.observed}, expected {self.expected}"
        )


class ControlFailure(RuntimeError):
    """Raised when a blocking control fails."""


def enforce_controls(results: Iterable[ControlResult]) -> None:
    """Raise :class:`ControlFailure` listing all failed blocking controls, if there are any."""
    failures = [str(result) for result in results if result.blocks]
    if failures:
        raise ControlFailure("; ".join(failures))


def measure(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute named aggregates over all rows in one pass."""
    return (
        rows.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict()
    )


def expect_no_violations(
    subject: str, counts: dict[str, int], blocking: bool = True
) -> list[ControlResult]:
    """Return one control result per named violation count, each expecting zero."""
    return [
        ControlResult(subject, check, count, 0, blocking)
        for check, count in counts.items()
    ]


def results_to_df(spark: SparkSession, results: Iterable[ControlResult]) -> DataFrame:
    """Convert control results to a DataFrame for storage or display."""
    return create_literal_df(
        spark,
        (
            {
                "subject": result.subject,
                "check_name": result.check,
                "blocking": result.blocking,
                "observed": result.observed,
                "expected": result.expected,
                "result": result.result,
            }
            for result in results
        ),
        "subject string, check_name string, blocking boolean, "
        f"observed {TOTAL}, expected {TOTAL}, result string",
    )
