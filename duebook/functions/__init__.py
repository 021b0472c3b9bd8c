"""Column expressions for text, dates, money and invoice status, built from native functions."""

from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce, wraps
from operator import or_
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Expressions = TypeVar("Expressions")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Memoize an expression builder per JVM, keyed on its hashable arguments.

    Every operator in an expression is a JVM call, and the cleaning rules need thousands of them.
    Expressions are immutable and hold no data, so they can be reused for the lifetime of the JVM.
    """
    cached_build = cache(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Expressions:
        return cached_build(SparkContext._gateway, *args)

    return wrapper
