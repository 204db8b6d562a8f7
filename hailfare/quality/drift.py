"""Detect schema drift by profiling the JSON paths and types in fetched weather files."""

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PATH_STATS_SCHEMA = (
    "json_path string, json_type string, file_count bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def detect_schema_drift(weather_files: DataFrame) -> DataFrame:
    """Return the file count and the first and last seen times for each JSON path and type.

    Paths use dot notation and mark array elements with ``[]``. Bodies that are not a single valid
    JSON object are ignored. A body nested too deeply to parse (thousands of levels) is reported
    under the empty path with the type ``too_deep``.
    """
    path_stats = weather_files.select("fetched_at", "body").mapInPandas(
        _make_json_path_profiler(), _PATH_STATS_SCHEMA
    )
    return path_stats.groupBy("json_path", "json_type").agg(
        F.sum("file_count").alias("file_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _make_json_path_profiler() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build a ``mapInPandas`` function that pre-aggregates each batch to minimize the shuffle.

    This step uses Python because no built-in function traverses JSON to arbitrary depth. Spark
    serializes closures by value, so executors do not need this package installed.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
        int: "integer",
        float: "decimal",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def infer_schema(
        body: str, decoder: json.JSONDecoder
    ) -> frozenset[tuple[str, str]]:
        try:
            document = decoder.decode(body)
        except ValueError:
            return frozenset()
        except RecursionError:
            return frozenset(
                {("", "too_deep")} if body.lstrip().startswith("{") else ()
            )
        stack = list(document.items()) if isinstance(document, dict) else []
        schema = set()
        while stack:
            path, value = stack.pop()
            schema.add((path, type_names[type(value)]))
            if isinstance(value, dict):
                stack += [(f"{path}.{name}", child) for name, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        return frozenset(schema)

    def profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = json.JSONDecoder(parse_constant=reject_constant)
        for batch in batches:
            schemas = batch["body"].map(lambda body: infer_schema(body, decoder))
            by_schema = (
                batch["fetched_at"]
                .groupby(schemas, sort=False)
                .agg(["size", "min", "max"])
            )
            # JSON escapes can produce unpaired surrogates, which are invalid in Spark strings.
            rows = [
                (path.encode(errors="replace").decode(), json_type, *stats)
                for schema, *stats in by_schema.itertuples()
                for path, json_type in schema
            ]
            if rows:
                yield pd.DataFrame(rows)

    return profile_batches
