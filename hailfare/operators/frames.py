"""DataFrame helpers for schema enforcement and row counting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hailfare.functions.clock import from_seconds


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return a sorted list of the required columns that are missing, ignoring case."""
    present = {name.lower() for name in columns}
    return sorted(name for name in required if name.lower() not in present)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly.

    Input column names are case-insensitive. Missing columns and failed casts become null.
    """
    if rows.schema == schema:
        return rows
    fields = {field.name.lower(): field for field in rows.schema}
    return rows.select(
        *(
            _try_cast_column(fields.get(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def count_cast_failures(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Build a count of the values ``conform_to_schema`` nulls out in each column that it casts."""
    target_types = {field.name: field.dataType for field in target_schema}
    return {
        name: F.count(field.name) - F.count(_try_cast_column(field, target_types[name]))
        for field in source_schema
        if target_types.get(name := field.name.lower(), field.dataType)
        != field.dataType
    }


def _try_cast_column(field: StructField | None, target_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(target_type)
    value = F.col(field.name)
    if field.dataType == target_type:
        return value
    if isinstance(field.dataType, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return from_seconds(F.unix_seconds(value))
    converted = value.try_cast(target_type)
    if isinstance(field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(converted == value, converted)
    return converted


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a local relation from a few tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_per_df(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def count_by(rows: DataFrame, group_col: Column) -> dict[Any, int]:
    """Collect the row count for each value of a low-cardinality expression, such as a day."""
    return dict(rows.groupBy(group_col).count().collect())


class ObservedAggregate:
    """Computes an aggregate of ``rows``, by default their count, during the action that reads them.

    This avoids an extra scan. Upstream of a shuffle, rows recomputed after a failure are counted
    again, so use counts observed there for reporting only.
    """

    def __init__(self, rows: DataFrame, aggregate: Column | None = None):
        self._source = rows
        self._aggregate = F.count("*") if aggregate is None else aggregate
        self._observation = Observation()
        self.rows = rows.observe(self._observation, self._aggregate.alias("value"))

    def value(self) -> Any:
        """Return the aggregate. Call this only after an action has read ``rows``."""
        try:
            return self._observation.get["value"]
        except Py4JJavaError:
            # Spark prunes stages with empty output from the plan, along with their metrics.
            return self._source.agg(self._aggregate).first()[0]
