"""Corpus table I/O and the document ID deduplication shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.llm.arrays import SMALL_BATCH_CONF
from hailfare.operators.joins import broadcast_if_small
from hailfare.session import changed_settings
from hailfare.storage.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, passing text to its Python UDFs in small Arrow batches."""
    with changed_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialize(df)


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep one row per ID, for operators whose output references rows by ID.

    Rows with a null ID cannot be referenced and are dropped. Among duplicates, the row whose JSON
    representation sorts last is kept. Only the IDs and the rows with duplicate IDs are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    id_counts = df.groupBy(F.col(id_col).alias("id")).count()
    duplicate_ids = id_counts.filter("count > 1").select("id")
    if not duplicate_ids.count():
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    is_duplicate = df[id_col] == duplicate_ids["id"]
    duplicates_df = df.join(duplicate_ids, is_duplicate, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduped_df = duplicates_df.groupBy(F.col("row")[id_col]).agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return df.join(duplicate_ids, is_duplicate, "left_anti").union(
        deduped_df.select("row.*")
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove rejected documents with an anti join on ``doc_id``, preserving all columns."""
    rejected_ids = broadcast_if_small(rejected_df.select(F.col("doc_id").alias("id")))
    return docs_df.join(
        rejected_ids, docs_df["doc_id"] == rejected_ids["id"], "left_anti"
    )
