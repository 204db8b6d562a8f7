"""Read and write warehouse tables in a relational database over JDBC.

Each connection inserts its rows in one transaction. If an executor is lost just after committing,
Spark inserts those rows again, so every load here detects duplicates and is idempotent.
"""

import logging
from bisect import bisect
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.errors import TableIntegrityError
from hailfare.session import is_local_mode
from hailfare.storage.scratch import materialize
from hailfare.storage.warehouse import TableSpec, validate_identifier

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.hailfare.jdbc"

_CREDENTIAL_KEYS = ("user", "password")
_STANDARD_TYPES = {
    "TIMESTAMP_NTZ": "TIMESTAMP",
    "DOUBLE": "DOUBLE PRECISION",
    "STRING": "TEXT",
}

# Derby loads twice as fast with table-level locking. Its log file is not needed.
_EMBEDDED_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database that is reachable from every executor.

    ``properties`` holds the credentials and any other JDBC options. ``connections`` is the maximum
    number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession, or_embedded: bool = False) -> "Database":
        """The database that ``spark.hailfare.jdbc.url``, ``.user`` and ``.password`` name.

        With ``or_embedded``, a one-process session that names none gets a new in-memory Derby
        database. No other process could see that one, so on a cluster the URL is always required.
        """
        url = spark.conf.get(f"{SETTINGS_PREFIX}.url", None)
        if url:
            settings = {
                key: spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
                for key in _CREDENTIAL_KEYS
            }
            credentials = {key: value for key, value in settings.items() if value}
            connections = spark.conf.get(
                f"{SETTINGS_PREFIX}.connections", str(cls.connections)
            )
            return cls(spark, url, credentials, int(connections))
        if or_embedded and is_local_mode(spark):
            return cls._embedded(spark)
        raise ValueError(
            f"Set {SETTINGS_PREFIX}.url to a database that all executors reach"
        )

    @classmethod
    def _embedded(cls, spark: SparkSession) -> "Database":
        database = cls(spark, f"jdbc:derby:memory:hailfare_{uuid4().hex};create=true")
        # Derby reads its settings from JVM system properties on the first connection.
        system = spark._jvm.java.lang.System
        unset = [
            name for name in _EMBEDDED_SETTINGS if system.getProperty(name) is None
        ]
        try:
            for name in unset:
                system.setProperty(name, _EMBEDDED_SETTINGS[name])
            with database._connection():
                return database
        finally:
            for name in unset:
                system.clearProperty(name)

    def create(self, spec: TableSpec) -> None:
        """Create the table with its types, string lengths and primary key if it does not exist."""
        name = validate_identifier(spec.name)
        definitions = [
            f'"{column}" {self._type(dtype)}' for column, dtype in spec.columns.items()
        ]
        if spec.has_primary_key:
            key_columns = ", ".join(f'"{column}"' for column in spec.key)
            definitions.append(f"PRIMARY KEY ({key_columns})")
        with self._connection() as connection:
            if not _has_table(connection, name):
                _execute(connection, f"CREATE TABLE {name} ({', '.join(definitions)})")

    def empty(self, spec: TableSpec) -> None:
        """Truncate the table, keeping its schema and key."""
        with self._connection() as connection:
            _execute(connection, f"TRUNCATE TABLE {validate_identifier(spec.name)}")

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert the rows without deduplicating. A duplicate primary key raises an error."""
        df = df.select(*spec.columns)
        if spec.has_primary_key:
            # Each connection writes its own range of the primary key index, in sorted order.
            df = df.repartitionByRange(self.connections, *spec.key)
            df = df.sortWithinPartitions(*spec.key)
        else:
            # Partition by key so that rows sharing a key are committed atomically.
            df = df.repartition(self.connections, *spec.key)
        writer = df.write.format("jdbc").options(**self._options(), dbtable=spec.name)
        writer.option("batchsize", self.batch_rows).mode("append").save()

    def insert_new(self, spec: TableSpec, df: DataFrame) -> int:
        """Insert the rows whose key is not in the table yet, and return the number inserted.

        A failed write is retried with the remaining rows, as long as each attempt makes progress.
        Without a primary key to reject them, duplicates are detected by row count and removed.
        """
        if not spec.key:
            raise ValueError(f"{spec.name} has no key to tell new rows by")
        self.create(spec)
        row_count = initial_count = self._count(spec)
        while True:
            try:
                self.append(spec, self._unknown(spec, df) if row_count else df)
                break
            except Py4JJavaError:
                previous_count, row_count = row_count, self._count(spec)
                if row_count == previous_count:
                    raise
                log.warning(
                    "Loading %s broke off at %d rows; resuming", spec.name, row_count
                )
        if not spec.unique:
            self._undo_doubling(spec, df)
        return self._count(spec) - initial_count

    def reload(self, spec: TableSpec, df: DataFrame, max_attempts: int = 3) -> int:
        """Truncate the table, load ``df`` into it and return the row count.

        ``df`` may be evaluated more than once. Without a primary key, duplicates can only be
        detected by row count, and a mismatch restarts the load.
        """
        self.create(spec)
        if spec.has_primary_key:
            self.empty(spec)
            return self.insert_new(spec, df)
        expected = df.count()
        for _ in range(max_attempts):
            self.empty(spec)
            self.append(spec, df)
            if self._count(spec) == expected:
                return expected
        raise TableIntegrityError(
            f"{spec.name} holds {self._count(spec)} rows instead of {expected}"
        )

    def read(self, spec: TableSpec, view: str | None = None) -> DataFrame:
        """Read the table in parallel by time range, optionally registering it as a temp view."""
        df = self.spark.read.jdbc(
            self.url,
            spec.name,
            predicates=self._ranges(spec),
            properties=self._options(),
        )
        if view:
            df.createOrReplaceTempView(view)
        return df

    def _count(self, spec: TableSpec) -> int:
        return self._query(f'SELECT COUNT(*) AS "rows" FROM {spec.name}').first()[0]

    def _unknown(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        # Materialize before the first insert so that the load never blocks on its own locks.
        return materialize(df.join(self.read(spec), list(spec.key), "left_anti"))

    def _undo_doubling(self, spec: TableSpec, df: DataFrame) -> None:
        extra_count = self._count(spec) - df.count()
        if extra_count > 0:
            unmatched = materialize(
                self.read(spec).join(df, list(spec.key), "left_anti")
            )
            if unmatched.count() < extra_count:
                self.reload(spec, unmatched.unionByName(df.select(*spec.columns)))

    def _ranges(self, spec: TableSpec) -> list[str] | None:
        """Build JDBC predicates that split the table into date ranges with similar row counts.

        Equal-width ranges would be skewed: a few outlier timestamps put all other rows in one.
        """
        if not spec.dated_by or self.connections == 1:
            return None
        time_col = f'"{spec.dated_by}"'
        day_expr = f"CAST({time_col} AS DATE)"
        counts = self._query(
            f'SELECT {day_expr} AS "day", COUNT(*) AS "rows" FROM {spec.name} GROUP BY {day_expr}'
        )
        days = sorted(
            counts.dropna().select(F.col("day").cast("string"), "rows").collect()
        )
        if not days:
            return None
        cumulative = list(accumulate(row_count for _, row_count in days))
        offsets = (
            cumulative[-1] * i / self.connections for i in range(1, self.connections)
        )
        bounds = sorted(
            {f"'{days[bisect(cumulative, offset)][0]} 00:00:00'" for offset in offsets}
        )
        inner = [
            f"{time_col} >= {low} AND {time_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{time_col} < {bounds[0]} OR {time_col} IS NULL",
            *inner,
            f"{time_col} >= {bounds[-1]}",
        ]

    def _query(self, sql: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._options(), query=sql).load()
        )

    def _options(self) -> dict[str, str]:
        return {**self.properties, "url": self.url, "preferTimestampNTZ": "true"}

    def _type(self, dtype: str) -> str:
        dtype = _STANDARD_TYPES.get(dtype, dtype)
        if self.url.startswith("jdbc:derby:"):
            # Spark binds null strings as CLOB, which Derby rejects for a VARCHAR column.
            return dtype.replace("VARCHAR", "CLOB").replace("TEXT", "CLOB")
        return dtype

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _has_table(connection: JavaObject, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(None, connection.getSchema(), stored_name, None)
    ) as tables:
        return tables.next()


def _execute(connection: JavaObject, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.execute(sql)
