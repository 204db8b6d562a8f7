"""Test helpers for comparing DataFrames with expected results, ignoring row order."""

from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hailfare.plain_sql import get_query_sql
from hailfare.sources.dataset import SCHEMAS

KEY = ["vendorid", "pickup_time", "dropoff_time"]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def reference_trips(data_dir: str, clean: bool = False) -> pd.DataFrame:
    """Load and deduplicate trips with pandas, adding a ``seconds`` duration column."""
    column_mapping = {
        "tpep_pickup_datetime": "pickup_time",
        "tpep_dropoff_datetime": "dropoff_time",
    }
    trips = pd.read_parquet(Path(data_dir) / "raw_trips.parquet").rename(
        columns=column_mapping
    )
    if clean:
        trips = trips.query("passenger_count > 0 and trip_distance > 0")
    trips = (
        trips.dropna(subset=KEY)
        .sort_values(["source_file", "file_row"])
        .drop_duplicates(KEY)
    )
    return trips.assign(
        seconds=(trips.dropoff_time - trips.pickup_time).dt.total_seconds()
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    column_values = df.select(*columns).orderBy(*columns).toArrow().to_pydict().values()
    return (
        list(zip(*column_values, strict=True))
        if len(columns) > 1
        else next(iter(column_values))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order; float tolerance is 1e-9."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values of {name} differ"


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a Spark query returns the same rows as its reference SQL run in DuckDB."""
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, get_query_sql(query)))


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
