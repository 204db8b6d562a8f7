"""Typed Parquet tables in the Spark catalog, with their read and write operations.

Appends, and all changes to a partitioned table, modify the stored files only when their Spark write
commits, so a failed job leaves the table unchanged. A table supports one writer at a time.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import Enum
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.operators.frames import ObservedAggregate, count_by
from hailfare.operators.joins import (
    Sieve,
    broadcast_if_small,
    build_key_filter,
    materialize_lookup,
)
from hailfare.session import (
    DIRECT_WRITE_SETTINGS,
    FOOTER_COUNT_SETTINGS,
    changed_settings,
)
from hailfare.storage import files, scratch
from hailfare.storage.change_log import ChangeLog

# The number of partitions in a hash-partitioned table.
NUM_BUCKETS = 32
# A faulty clock can give a day whose start or end overflows a timestamp; days up to here are safe.
_MAX_STANDARD_DAY_NUMBER = 99991231


def day_number(time_col: str) -> Column:
    """Return a timestamp's date as the day number tables use, like 20250131, or 0 for null."""
    return F.expr(
        f"coalesce(year({time_col}) * 10000L + month({time_col}) * 100 + day({time_col}), 0)"
    )


def collect_day_numbers(df: DataFrame, time_col: str) -> list[int]:
    """Collect a column's distinct day numbers. The result size is bounded by days, not rows."""
    return sorted(
        day for (day,) in df.select(day_number(time_col)).distinct().collect()
    )


class Grain(Enum):
    """Partition granularity. A merge reads and rewrites whole partitions."""

    MONTH = "month"
    DAY = "day"
    BUCKET = "bucket"

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"part_{self.value}"

    @property
    def divisor(self) -> int:
        """The divisor that converts a day number to a partition value, like 202501 or 20250131."""
        return 100 if self is Grain.MONTH else 1


DEFAULT_GRAIN = Grain.DAY


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key, and the time column that partitions it, if any.

    A key that is not ``unique`` only prevents rows from being reloaded: duplicates within one load
    are all kept. A table that is looked up by a column other than time is ``hashed_by`` that column
    instead, and bucket numbers then replace day numbers. A table whose daily partitions would
    produce small files sets its own ``grain`` to override the warehouse default.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: bool = True
    dated_by: str | None = None
    hashed_by: str | None = None
    grain: Grain | None = None

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is partitioned, by time or by hash."""
        return bool(self.dated_by or self.hashed_by)

    def place(self) -> Column:
        """Return a row's day number, or its bucket number if the table is hash-partitioned."""
        if self.hashed_by:
            return F.pmod(F.xxhash64(self.hashed_by), F.lit(NUM_BUCKETS))
        return day_number(self.dated_by)

    @property
    def has_primary_key(self) -> bool:
        """Whether the table has a key that uniquely identifies each row."""
        return bool(self.key) and self.unique


@dataclass(frozen=True)
class Table:
    """A stored table. Its partition column is hidden from readers and writers."""

    spark: SparkSession
    name: str
    folder: str
    spec: TableSpec
    grain: Grain

    @property
    def changes(self) -> ChangeLog:
        """The log of days that have been written, for downstream consumers of this table."""
        return ChangeLog(
            self.spark, f"{files.parent_path(self.folder)}/_changes/{self.spec.name}"
        )

    def partition(self) -> Column:
        """Return a row's partition value, or 0 if the table is unpartitioned."""
        if not self.spec.is_partitioned:
            return F.lit(0)
        return F.floor(self.spec.place() / self.grain.divisor)

    def lies_with(self, days: Collection[int]) -> Column:
        """Return a predicate for rows in the partitions that contain the given days."""
        return self.partition().isin(*self._periods(days))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value, for a write whose other rows are already clustered."""
        with_partition_df = df.select(
            *self.spec.columns, self.partition().alias("_partition")
        )
        return with_partition_df.hint("rebalance", "_partition").drop("_partition")

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the partitions that contain the given days."""
        if days is None or not self.spec.is_partitioned:
            return self._scan("true")
        in_list = ", ".join(str(value) for value in sorted(self._periods(days)))
        return self._scan(f"{self.grain.column} IN ({in_list})" if days else "false")

    def read_dates(self, days: Collection[int] | None) -> DataFrame:
        """Like ``read``, but filter out a month's other days, skipping their row groups."""
        df = self.read(days)
        if not days or not self.spec.dated_by or self.grain is not Grain.MONTH:
            return df
        return df.filter(
            _day_range_predicate(days, self.spec.dated_by)
            & self.spec.place().isin(*days)
        )

    def read_latest(self) -> DataFrame:
        """Read all rows, including partitions added by an application with another catalog."""
        if self.spec.is_partitioned:
            self.spark.catalog.recoverPartitions(self.name)
        return self.read()

    def read_far(self, key_filter: Sieve, days: Collection[int]) -> DataFrame:
        """Read the non-candidate (``far``) rows of ``read(days)``, pruning partitions with none."""
        if self.grain is not Grain.MONTH:
            days = set(days) - set(key_filter.whole_days)
        return key_filter.far(self.read(days))

    def read_files(self, path_glob: str = "") -> DataFrame:
        """Read the table's folder, or a glob under it, by path for ``FOOTER_COUNT_SETTINGS``."""
        reader = self.spark.read.schema(self.spark.table(self.name).schema)
        return reader.option("basePath", self.folder).parquet(
            f"{self.folder}/{path_glob}"
        )

    def count_by_day(self, days: Collection[int]) -> dict[int, int]:
        """Count rows for the given days, using Parquet footers if each has its own partition."""
        if self.grain is Grain.MONTH:
            return count_by(self.read_dates(days), self.spec.place())
        partition_glob = f"{self.grain.column}={{{','.join(map(str, days))}}}"
        if not days or not files.path_exists(
            self.spark, f"{self.folder}/{partition_glob}"
        ):
            return {}
        with changed_settings(self.spark, FOOTER_COUNT_SETTINGS):
            return count_by(self.read_files(partition_glob), F.col(self.grain.column))

    def matching(self, lookup_df: DataFrame, days: Collection[int]) -> DataFrame:
        """Return the existing rows for the given days whose key appears in ``lookup_df``."""
        key_cols = list(self.spec.key)
        return self.read_dates(days).join(
            lookup_df.select(*key_cols), key_cols, "left_semi"
        )

    def unknown(self, df: DataFrame, days: Collection[int] | None = None) -> DataFrame:
        """Return the rows whose key is not in the table yet, searching only ``days`` if given."""
        existing_keys_df = self.read_dates(days).selectExpr(
            *self.spec.key, "true AS _stored"
        )
        if not self.spec.unique:
            existing_keys_df = existing_keys_df.distinct()
        # Spark would push an anti join below the caller's deduplication, which would then no
        # longer reduce a hot key's rows before the shuffle. It does not push down an outer join.
        joined_df = df.join(existing_keys_df, list(self.spec.key), "left")
        return joined_df.filter("_stored IS NULL").drop("_stored")

    def unknown_among_few(self, df: DataFrame, days: Collection[int]) -> DataFrame:
        """Like ``unknown``, for a batch that is small relative to the existing data for its days.

        Existing keys are filtered by the batch's keys during the scan, rather than shuffled.
        """
        df, lookup_df = materialize_lookup(df)
        return df.join(self.matching(lookup_df, days), list(self.spec.key), "left_anti")

    def append(
        self, df: DataFrame, days: Collection[int] | None = None, gather: bool = True
    ) -> None:
        """Append the rows. Providing ``days`` avoids an extra pass to find them for ``changes``.

        Rows already clustered by day, as when read from another table, need no ``gather`` shuffle.
        """
        if days is None and self.changes.is_kept():
            df, (days,) = scratch.materialize_with_metrics(
                df, F.collect_set(self.spec.place())
            )
        self._write(f"INSERT INTO {self.name}", df, days, gather)

    def insert_new(self, df: DataFrame, days: Collection[int] | None = None) -> None:
        """Insert the rows whose key is not in the table yet."""
        self.append(self.unknown(df, days), days)

    def replace(
        self, df: DataFrame, days: Collection[int] | None = None, gather: bool = True
    ) -> None:
        """Overwrite all rows, or those returned by ``read(days)``, keeping the table definition."""
        existing_partitions = self._stored_periods()
        if days is not None:
            existing_partitions &= self._periods(days)
        if not existing_partitions:
            self.replace_partitions(df, days, gather)
            return
        observed_days = ObservedAggregate(df, F.collect_set(self.spec.place()))
        self.replace_partitions(observed_days.rows, days, gather)
        for partition_value in existing_partitions - self._periods(
            observed_days.value()
        ):
            self._empty_partition(partition_value)

    def replace_partitions(
        self, df: DataFrame, days: Collection[int] | None = None, gather: bool = True
    ) -> None:
        """Dynamically overwrite the partitions in ``df``, which may be read from this table."""
        overwrite_sql = (
            f"INSERT OVERWRITE {self.name} WITH (partitionOverwriteMode 'dynamic')"
        )
        self._write(overwrite_sql, df, days, gather)

    def replace_groups(
        self, df: DataFrame, groups_df: DataFrame, days: Collection[int]
    ) -> None:
        """Replace the existing rows that match ``groups_df`` on all of its columns with ``df``.

        ``days`` must cover the groups, and each existing group needs at least one replacement row.
        """
        retained_df = self.read(days).join(groups_df, groups_df.columns, "left_anti")
        self.replace_partitions(
            retained_df.unionByName(df.select(*self.spec.columns)), days
        )

    def replace_dates(
        self, df: DataFrame, time_col: str, days: Collection[int] | None
    ) -> None:
        """Overwrite an aggregate table, or only the given days, regardless of its partitioning."""
        if days is not None:
            is_replaced = day_number(time_col).isin(list(days))
            retained_df = self.read(days).filter(~is_replaced)
            df = scratch.materialize(retained_df.unionByName(df.filter(is_replaced)))
        self.replace(df, days)

    def swap(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace existing rows ``old_df`` with ``new_df``, rewriting only changed partitions."""
        old_df, new_df = (df.select(*self.spec.columns) for df in (old_df, new_df))
        signed_df = old_df.withColumn("_change", F.lit(-1)).union(
            new_df.withColumn("_change", F.lit(1))
        )
        net_df = signed_df.groupBy(*self.spec.columns).agg(
            F.sum("_change").alias("_change")
        )
        days_agg = F.collect_set(self.spec.place())
        diff_df, (days,) = scratch.materialize_with_metrics(
            net_df.filter("_change <> 0"), days_agg
        )
        if not days:
            return

        join_keys = sorted({*self.spec.key, self.spec.dated_by or self.spec.hashed_by})
        deleted_keys_df = broadcast_if_small(
            diff_df.filter("_change < 0").select(*join_keys)
        )
        retained_df = self.read(days).join(deleted_keys_df, join_keys, "left_anti")
        self.replace(
            retained_df.unionByName(diff_df.filter("_change > 0").drop("_change")), days
        )

    def withdraw(
        self,
        keys_df: DataFrame,
        replacements_df: DataFrame,
        days: Collection[int],
        key_filter: Sieve | None = None,
    ) -> DataFrame:
        """Delete or update the rows that match ``keys_df``, whose keys include the time column.

        If a matched key is also in ``replacements_df`` (at most one row per key), the row is
        updated instead of deleted, and columns missing from the replacement keep their values. Only
        changed partitions are written. Passing a ``key_filter`` for the same keys avoids a rebuild.

        Returns the matched keys, each with an ``is_replaced`` flag.
        """
        key_cols = list(self.spec.key)
        existing_df = self.read(days)
        update_cols = [
            name
            for name in existing_df.columns
            if name in replacements_df.columns and name not in key_cols
        ]
        if key_filter:
            cast_keys = [
                F.col(name).cast(keys_df.schema[name].dataType) for name in key_cols
            ]
            key_filter = key_filter.applied_to(cast_keys, self.spec.place())
        else:
            key_filter = build_key_filter(
                keys_df, existing_df, key_cols, self.spec.place()
            )
        flagged_keys_df = (
            keys_df.select(*key_cols).distinct().withColumn("_is_named", F.lit(True))
        )
        updates_df = replacements_df.select(
            *key_cols, F.struct(*update_cols).alias("_new")
        )
        joined_df = (
            key_filter.near(existing_df)
            .join(flagged_keys_df, key_cols, "left")
            .join(updates_df, key_cols, "left")
        )
        exprs = {
            name: F.expr(f"IF(_is_named, _new.`{name}`, `{name}`)")
            for name in update_cols
        }
        exprs["is_replaced"] = F.col("_new").isNotNull()
        exprs["_differs"] = F.col("_is_named") & ~F.col("_new").eqNullSafe(
            F.struct(*update_cols)
        )
        merged_df, (changed_days,) = scratch.materialize_with_metrics(
            joined_df.withColumns(exprs).drop("_new"),
            F.collect_set(F.when(F.col("_differs"), self.spec.place())),
        )
        if changed_days:
            retained_df = merged_df.filter("_is_named IS NULL OR is_replaced")
            retained_df = self.gathered(
                retained_df.filter(self.lies_with(changed_days))
            )
            self.replace(
                self.read_far(key_filter, changed_days).union(retained_df),
                changed_days,
                gather=False,
            )
        return (
            merged_df.filter("_is_named")
            .select(*key_cols, "is_replaced")
            .dropDuplicates(key_cols)
        )

    def _periods(self, days: Collection[int]) -> set[int]:
        return {day // self.grain.divisor for day in days}

    def _stored_periods(self) -> set[int]:
        if not self.spec.is_partitioned:
            return set()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {int(partition.split("=")[1]) for (partition,) in partitions}

    def _scan(self, condition: str) -> DataFrame:
        # Micro-batches write through their own session, which leaves this one's file cache stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.sql(
            f"SELECT {_quoted_column_list(self.spec)} FROM {self.name} WHERE {condition}"
        )

    def _write(
        self, command: str, df: DataFrame, days: Collection[int] | None, gather: bool
    ) -> None:
        self.changes.note(days)
        columns = _quoted_column_list(self.spec)
        if self.spec.is_partitioned:
            df = df.withColumn(self.grain.column, self.partition())
            columns += f", {self.grain.column}"
            if gather:
                # Rebalance to avoid writing one file per task per day; skewed days are split.
                df = df.hint("rebalance", self.grain.column)
        with changed_settings(df.sparkSession, {} if gather else DIRECT_WRITE_SETTINGS):
            df.sparkSession.sql(f"{command} SELECT {columns} FROM {{rows}}", rows=df)

    def _empty_partition(self, partition_value: int) -> None:
        nulls = ", ".join("NULL" for _ in self.spec.columns)
        partition_spec = f"PARTITION ({self.grain.column} = {partition_value})"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} LIMIT 0"
        )


class Warehouse:
    """A Spark catalog database whose tables are stored under one folder.

    It needs no persistent metastore: tables found in the folder are registered again.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "hailfare",
        grain: Grain = DEFAULT_GRAIN,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = validate_identifier(database)
        self.grain = grain
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :at",
            {"at": self.location},
        )
        catalog_uri = unquote(spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(spark, catalog_uri) != self.location:
            raise ValueError(
                f"Database {database} lies at {catalog_uri}, not at {self.location}"
            )

    @classmethod
    def temporary(
        cls, spark: SparkSession, grain: Grain = DEFAULT_GRAIN
    ) -> "Warehouse":
        """Create an empty warehouse whose files last for the lifetime of the application."""
        return cls(
            spark,
            scratch.create_scratch_folder(spark, "warehouse"),
            f"hailfare_{uuid4().hex}",
            grain,
        )

    def name_of(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        return f"{self.database}.{validate_identifier(name)}"

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table. An existing table keeps its partition granularity."""
        if spec.name not in self._tables:
            name = self.name_of(spec.name)
            folder = f"{self.location}/{spec.name}"
            if self.spark.catalog.tableExists(name):
                columns = self.spark.table(name).columns
                grain = next(
                    (grain for grain in Grain if grain.column in columns), self.grain
                )
            else:
                grain = self._register(name, folder, spec)
            self._tables[spec.name] = Table(self.spark, name, folder, spec, grain)
        return self._tables[spec.name]

    def expose(self, spec: TableSpec, view: str) -> DataFrame:
        """Create or replace a view of a table's declared columns, and read it."""
        name = self.name_of(view)
        source = self.table(spec).name
        self.spark.catalog.refreshTable(source)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {_quoted_column_list(spec)} FROM {source}"
        )
        return self.spark.table(name)

    def _register(self, name: str, folder: str, spec: TableSpec) -> Grain:
        files.make_folder(self.spark, folder)
        existing_grains = [
            g for g in Grain if files.path_exists(self.spark, f"{folder}/{g.column}=*")
        ]
        grain = next(
            iter(existing_grains),
            Grain.BUCKET if spec.hashed_by else spec.grain or self.grain,
        )
        columns = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in spec.columns.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({grain.column} BIGINT)" if spec.is_partitioned else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} LOCATION :at",
            {"at": folder},
        )
        if existing_grains:
            self.spark.catalog.recoverPartitions(name)
        return grain


def validate_identifier(name: str) -> str:
    """Return the name if it is a valid unquoted SQL identifier, or raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


def _day_range_predicate(days: Collection[int], time_col: str) -> Column:
    """Build a predicate for Parquet pushdown, spanning each month's first to last given day."""
    if not all(0 <= day <= _MAX_STANDARD_DAY_NUMBER for day in days):
        return F.lit(True)
    predicates = [f"{time_col} IS NULL"] * (0 in days)
    for month, month_days in groupby(sorted(set(days) - {0}), lambda day: day // 100):
        dates = [
            f"make_date({month // 100}, {month % 100}, {day % 100})"
            for day in month_days
        ]
        predicates.append(
            f"date({time_col}) >= {dates[0]} AND date({time_col}) <= {dates[-1]}"
        )
    return F.expr(" OR ".join(predicates))


def _quoted_column_list(spec: TableSpec) -> str:
    return ", ".join(f"`{column}`" for column in spec.columns)
