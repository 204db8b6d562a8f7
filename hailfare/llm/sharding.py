"""Sharding by proportional stratified interleaving.

Each source is shuffled and spaced evenly over [0, 1): the row with rank r out of n maps to
(r + phase) / n. Sorting all rows by this fraction interleaves the sources, so any contiguous range,
including every shard and every part of a shard, has the source distribution of the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.llm.corpus import deduplicate_by_id
from hailfare.llm.expressions import deterministic_uniform
from hailfare.llm.ranking import rank_by_fraction
from hailfare.storage.scratch import materialize


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return each ``doc_id`` with its ``source``, ``shard`` and zero-based ``slot`` in that shard.

    Shard sizes differ by at most one row, and assignments depend only on the ids, sources and seed.
    No text is read. A null source is treated as a regular value, and ties are broken by the smaller
    id. Some shards are empty if there are fewer documents than shards. Null and duplicate ids are
    handled by ``deduplicate_by_id``; other columns are ignored.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # A per-source phase prevents tiny sources from clustering in the middle of the sort order.
    randomized_df = deduplicate_by_id(docs.select("doc_id", "source")).select(
        "*",
        deterministic_uniform("phase", seed, "source").alias("phase"),
        deterministic_uniform("shuffle", seed, "doc_id").alias("draw"),
    )
    fraction = (F.col("rank") + F.col("phase")) / F.col("group_total")
    fractions_df = rank_by_fraction(randomized_df, ["phase"], "draw", "doc_id").select(
        "doc_id", "source", fraction.alias("fraction")
    )
    interleaved_df = rank_by_fraction(
        materialize(fractions_df), [], "fraction", "doc_id"
    )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"rank * {shards} div group_total")
    )
    slot = F.expr(f"rank - (shard * group_total + {shards - 1}) div {shards}")
    return sharded_df.select(
        "doc_id", "source", F.col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int, seed: int = 0) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks can write to one shard; reading its files in name order yields rows sorted by
    ``slot``. Existing ``shard`` and ``slot`` columns are replaced.
    """
    docs = deduplicate_by_id(docs.drop("shard", "slot"))
    assignments = materialize(assign_shards(docs, shards, seed).drop("source"))
    sharded_df = docs.join(assignments, "doc_id").repartitionByRange("shard", "slot")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
