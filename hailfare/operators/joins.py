"""Helpers for joining a large, skewed table (up to a third of rows on one key) to a smaller one."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.functions.columns import ColumnOrName
from hailfare.operators.frames import count_by
from hailfare.storage.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.hailfare.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_BROADCAST_HASH = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits the size limit.

    Size is measured as uncompressed text during the write. Above the limit the join shuffles, but
    materializing still helps: Spark splits a skewed key only between two plain shuffles, not when
    one side comes directly from an aggregation or a window on the same key.
    """
    return materialize_lookup(df)[1]


def materialize_lookup(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return it both unhinted and as ``broadcast_if_small`` would."""
    limit = _broadcast_limit(df)
    materialized, (size,) = materialize_with_metrics(
        df, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return materialized, (
        F.broadcast(materialized) if (size or 0) <= limit else materialized
    )


@dataclass(frozen=True)
class Sieve:
    """A shuffle-free prefilter for rows that may match a set of keys; see ``build_key_filter``.

    For rows with unique keys, ``most_near`` is an approximate upper bound on candidates per day.
    """

    key: Sequence[ColumnOrName]
    day: Column
    whole_days: list[int]
    sifted_days: list[int]
    hashes: DataFrame | None
    most_near: Mapping[int, int]

    def applied_to(self, key_cols: Sequence[ColumnOrName], day_col: Column) -> "Sieve":
        """Return a copy of this filter for other key columns, which must have the same types."""
        return replace(self, key=key_cols, day=day_col)

    def near(self, df: DataFrame) -> DataFrame:
        """Return candidate rows: all key matches, plus false positives that a join must remove."""
        return self._marked(df).filter("_is_near").select(*df.columns)

    def far(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``near`` excludes, none of which match a key."""
        return self._marked(df).filter("NOT _is_near").select(*df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        is_unfiltered_day = self.day.isin(self.whole_days)
        if self.hashes is None:
            return df.withColumn("_is_near", is_unfiltered_day)
        joined = df.join(self.hashes, F.xxhash64(*self.key) == F.col("_hash"), "left")
        is_hash_match = F.col("_hash").isNotNull() & self.day.isin(self.sifted_days)
        return joined.withColumn("_is_near", is_unfiltered_day | is_hash_match)


def build_key_filter(
    keys_df: DataFrame,
    df: DataFrame,
    key_cols: Sequence[str],
    day_col: Column,
    key_counts: Mapping[int, int] | None = None,
    row_counts: Mapping[int, int] | None = None,
) -> Sieve:
    """Build a ``Sieve`` that prefilters ``df`` by the keys in ``keys_df``.

    ``day_col`` must be derived from the key and never be null.

    A delivery covers some days densely and many others sparsely. For days with few keys relative
    to rows, key hashes are materialized and broadcast, up to the broadcast limit. On the delivery's
    other days, every row is a candidate. Passing the per-day ``key_counts`` or ``row_counts`` saves
    a scan.
    """
    keys_df = keys_df.select(
        *(F.col(name).cast(df.schema[name].dataType) for name in key_cols)
    )
    key_counts = count_by(keys_df, day_col) if key_counts is None else key_counts
    row_counts = count_by(df, day_col) if row_counts is None else row_counts

    hash_budget = _broadcast_limit(df) // _BYTES_PER_BROADCAST_HASH
    hashed_days = []
    full_days = []
    for count, day in sorted((count, day) for day, count in key_counts.items()):
        if count <= min(hash_budget, row_counts.get(day, 0) // 2):
            hashed_days.append(day)
            hash_budget -= count
        else:
            full_days.append(day)
    max_candidates = {d: key_counts[d] for d in hashed_days} | {
        d: row_counts.get(d, 0) for d in full_days
    }
    hashes = (
        keys_df.filter(day_col.isin(hashed_days))
        .select(F.xxhash64(*key_cols).alias("_hash"))
        .distinct()
    )
    lookup = F.broadcast(materialize(hashes)) if hashed_days else None
    return Sieve(key_cols, day_col, full_days, hashed_days, lookup, max_candidates)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
