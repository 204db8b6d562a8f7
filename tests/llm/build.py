"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.operators.frames import create_local_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS ",
    "naïve ÉCOLE Ελλάς 東京 😀 a b   c ́d\x00e",
    "it's   spaced \n \n out ,\r\n isn't it 's ",
    "x" * 3000,
)

_SYLLABLES = "an ble co der en fi go ing la mu or pre st ti".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words; different seeds give unrelated texts."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choice((". ", ".\n")) if index % 12 == 11 else " "
        parts.append((word.capitalize() if index % 12 == 0 else word) + separator)
    return "".join(parts).rstrip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English web documents with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(index, text, "en", "web") for index, text in enumerate(texts)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` rows."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_local_df(spark, rows_with_length, DOCUMENTS)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus a dotted name and a map column."""
    conflicting_cols = (
        F.lit("extra").alias(name) for name in (*names, "id", "row", "count", "a.b")
    )
    return df.select(
        "*", *conflicting_cols, F.create_map(F.lit(1), F.lit(2)).alias("a map")
    )


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical plan nodes that run Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    markers = ("Python", "Pandas", "Arrow", "ExistingRDD")
    return [
        line for line in plan.splitlines() if any(marker in line for marker in markers)
    ]
