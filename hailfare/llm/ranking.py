"""Compute ranks and running totals block by block to avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

_BLOCKS_PER_TASK = 8


def compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], block_col: str, weight: Column
) -> DataFrame:
    """Return the cumulative weight ``before`` each block in its group, and the ``group_total``."""
    block_totals = df.groupBy(*group_cols, block_col).agg(F.sum(weight).alias("weight"))
    group_window = Window.partitionBy(*group_cols)
    return block_totals.select(
        *group_cols,
        block_col,
        (F.sum("weight").over(group_window.orderBy(block_col)) - F.col("weight")).alias(
            "before"
        ),
        F.sum("weight").over(group_window).alias("group_total"),
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, and the group's row count as ``group_total``."""
    blocked_df = df.repartitionByRange(*group_cols, order_col).withColumn(
        "block", F.spark_partition_id()
    )
    return _rank_by_blocks(materialize(blocked_df), group_cols, order_col)


def rank_by_fraction(
    df: DataFrame, group_cols: Sequence[str], fraction_col: str, tiebreak_col: str
) -> DataFrame:
    """Rank like ``rank_within_groups``, saving one shuffle, by a sort key uniform over [0, 1)."""
    num_blocks = _BLOCKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocked_df = df.withColumn("block", F.floor(F.col(fraction_col) * num_blocks))
    return _rank_by_blocks(blocked_df, group_cols, fraction_col, tiebreak_col)


def _rank_by_blocks(
    blocked_df: DataFrame, group_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    offsets = broadcast_if_small(
        compute_block_offsets(blocked_df, group_cols, "block", F.lit(1))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy(*order_cols)
    )
    joined_df = blocked_df.join(offsets, [*group_cols, "block"])
    return joined_df.withColumn("rank", F.col("before") + rank_in_block - 1).drop(
        "block", "before"
    )
