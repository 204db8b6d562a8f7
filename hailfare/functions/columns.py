"""Shared helpers for building column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Expressions = TypeVar("Expressions")


def built_once(build: Callable[[], Expressions]) -> Callable[[], Expressions]:
    """Cache the expressions returned by ``build`` for the lifetime of the active SparkContext.

    Building a large expression takes hundreds of JVM calls, and streams need it every micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round a value down to the nearest multiple of ``step``."""
    return F.floor(column(value) / step) * step


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round to two decimal places. Equivalent to ``round(value, 2)`` but several times faster.

    Spark rounds a double via its decimal string. That only matters near a tie, so all other values
    of moderate magnitude are rounded arithmetically. Adding 0.0 normalises -0.0 to 0.0.
    """
    scaled = column(value) * 100
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e9)
    return F.when(use_fast_path, rounded / 100 + 0.0).otherwise(F.round(value, 2))
