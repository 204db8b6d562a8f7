"""Exact, deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

# Buckets are log-scaled: each holds about 1 / _HASH_BUCKETS as many rows as all preceding buckets.
_HASH_BUCKETS = 256


def stratified_sample(
    df: DataFrame, stratum_col: str, key_cols: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of n rows, including the null one.

    Rows with the smallest hashes of their unique key are selected, so the sample is independent of
    row order and partitioning. ``weight`` is n divided by the stratum's sample size.

    To avoid sorting a whole stratum, a histogram of its hashes locates the cutoff bucket, and only
    rows up to that bucket are shuffled. Buckets are narrower for smaller hashes, so each holds only
    a small fraction of the sample.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 1)
    # Wrap the stratum in a struct to make the join null-safe.
    df = materialize(df).withColumns(
        {
            "_stratum": F.struct(stratum_col),
            "_bucket": F.floor(F.log1p(key_hash) * _HASH_BUCKETS),
        }
    )

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / one_in)
    offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
    buckets = df.groupBy("_stratum", "_bucket").count()
    cutoffs = (
        buckets.withColumns(
            {"_quota": sample_size - offset, "weight": stratum_size / sample_size}
        )
        .filter("_quota BETWEEN 1 AND count")
        .select("_stratum", F.col("_bucket").alias("_last_bucket"), "_quota", "weight")
    )

    position = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy(key_hash, *key_cols)
    )
    return (
        df.join(broadcast_if_small(cutoffs), "_stratum")
        .filter("_bucket <= _last_bucket")
        .withColumn("_position", position)
        .filter("_bucket < _last_bucket OR _position <= _quota")
        .drop("_stratum", "_bucket", "_last_bucket", "_quota", "_position")
    )
