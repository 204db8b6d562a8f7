"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    # Splitting on a single literal character is much faster than matching a regex for every word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, terms)


def deterministic_uniform(salt: str, seed: int, key: Column | str) -> Column:
    """Hash the key to a pseudorandom value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / 2.0**53
