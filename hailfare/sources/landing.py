"""Helpers for streaming new files from a landing folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hailfare.storage import files


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame paired with a function that loads the rows of each micro-batch.

    ``load`` handles what a streaming source cannot, such as reading each file with its own schema.
    """

    arrivals: DataFrame
    load: Callable[[DataFrame], DataFrame] = lambda batch: batch


def relative_file_path(
    spark: SparkSession, pattern: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Convert file URIs to paths relative to the deepest wildcard-free folder of a path or glob.

    Top-level files get just their name, and files with the same name in subfolders stay distinct.
    """
    root_regex = rf"^[^/]*(//[^/]*)?(/[^/]+){{{files.root_depth(spark, pattern)}}}/"
    return F.url_decode(
        F.replace(F.regexp_replace(uri_col, root_regex, ""), F.lit("+"), F.lit("%2B"))
    )


def landing_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Return a stream reader with the given options that picks up new files of any age.

    By default, Spark silently skips files more than a week older than the newest one, such as a
    late delivery that was copied with its original modification time.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**options)
