"""Compaction of the small files that appends and streaming writes leave in a table."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.operators.frames import create_local_df
from hailfare.storage import files
from hailfare.storage.warehouse import Table

TARGET_FILE_BYTES = 128 * 2**20

_STAGING_PREFIX = "_compaction"


def file_sizes(table: Table) -> DataFrame:
    """Return the data file count and total bytes per ``Table.partition`` without opening files."""
    listing = table.spark.read.format("binaryFile").load(
        table.folder, recursiveFileLookup=True
    )
    partition_value = F.regexp_extract("path", r"=(-?\d+)/[^/]+$", 1).try_cast("bigint")
    return listing.groupBy(
        F.coalesce(partition_value, F.lit(0)).alias("partition")
    ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[int]:
    """Rewrite partitions that have too many files for their size, and return the partition values.

    Spark overwrites a partition by deleting it and renaming its replacement, so a crash in between
    would lose data. The compacted rows are therefore first written to a staging folder that is kept
    until the overwrite completes. The next compaction restores any missing partitions from it.
    """
    _restore_missing_partitions(table)
    sizes = (
        (*row, ceil(row.bytes / target_bytes)) for row in file_sizes(table).collect()
    )
    target_counts = {
        partition: target for partition, actual, _, target in sizes if target < actual
    }
    if not target_counts:
        return []

    spark = table.spark
    partition_cols = [table.grain.column] * table.spec.is_partitioned
    spark.catalog.refreshTable(table.name)
    partition = F.col(*partition_cols) if partition_cols else F.lit(0)
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    df = spark.table(table.name).withColumns(
        {"_partition": partition, "_draw": row_hash}
    )
    plan = F.broadcast(
        create_local_df(
            spark, target_counts.items(), "_partition bigint, _files bigint"
        )
    )
    salted = df.filter(F.col("_partition").isin(*target_counts)).join(
        plan, "_partition"
    )
    salted = salted.select(
        *table.spec.columns, *partition_cols, F.pmod("_draw", "_files").alias("_file")
    )

    staging = files.TemporaryFolder(
        spark, table.folder, _STAGING_PREFIX, outlasts_failure=True
    )
    salted.repartition(*partition_cols, "_file").write.parquet(
        staging.path, "append", partition_cols
    )
    compacted = spark.read.schema(salted.schema).parquet(f"{staging.path}/part*")
    table.replace_partitions(
        compacted.repartition(table.partition(), "_file"), [], gather=False
    )
    staging.remove()
    return sorted(target_counts)


def _restore_missing_partitions(table: Table) -> None:
    spark = table.spark
    for marker in files.list_newest_first(
        spark, f"{table.folder}/{_STAGING_PREFIX}-*/_SUCCESS"
    ):
        staged = [
            path
            for path, _ in files.list_visible_paths(
                spark, f"{files.parent_path(marker)}/*"
            )
        ]
        entries = files.list_visible_paths(spark, f"{table.folder}/*")
        existing = {files.name_of(path) for path, _ in entries}
        missing = [path for path in staged if files.name_of(path) not in existing]
        if missing and (table.spec.is_partitioned or not existing):
            table.append(spark.read.parquet(*missing))
