"""Per-file HyperLogLog sketches for monitoring duplicate rates without deduplicating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.columns import sum_or_zero
from hailfare.storage.warehouse import TableSpec
from hailfare.transforms.trips import RECORD_KEY, ROUTE, has_key

FILE_SKETCHES = TableSpec(
    "trip_file_sketches",
    {
        "file_month": "DATE",
        "source_file": "STRING",
        "row_count": "BIGINT",
        "trips": "BINARY",
        "routes": "BINARY",
    },
    key=("file_month", "source_file"),
)

# 2**14 registers take 16 KiB and give a standard error below one percent.
_REGISTER_BITS = 14


def build_file_sketches(records: DataFrame) -> DataFrame:
    """Build one ``FILE_SKETCHES`` row per file, with its row count and trip and route sketches."""
    has_route = F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    hashed = records.select(
        "file_month",
        "source_file",
        F.when(has_key(), F.xxhash64(*RECORD_KEY)).alias("trips"),
        F.when(has_route, F.xxhash64(*ROUTE)).alias("routes"),
    )
    return hashed.groupBy("file_month", "source_file").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(name, _REGISTER_BITS).alias(name)
            for name in ("trips", "routes")
        ),
    )


def estimate(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum row counts and estimate distinct trips and routes without rescanning source files."""
    distinct_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("trips", "routes")
    )
    return sketches.groupBy(*group_cols).agg(
        sum_or_zero("row_count").alias("row_count"), *distinct_counts
    )


def estimate_by_scope(sketches: DataFrame) -> DataFrame:
    """Return row counts and distinct count estimates per file, per month and overall."""
    scopes = {"file": ["source_file"], "month": ["file_month"], "all": []}
    by_file, by_month, overall = (
        estimate(sketches, *group_cols).withColumn("scope", F.lit(scope))
        for scope, group_cols in scopes.items()
    )
    estimates = by_file.unionByName(by_month, True).unionByName(overall, True)
    return estimates.select(
        "scope",
        "file_month",
        "source_file",
        "row_count",
        "distinct_trips",
        "distinct_routes",
    )
