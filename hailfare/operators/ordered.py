"""Running totals and exact quantiles that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.columns import ColumnOrName, column

# Number of consecutive integer values ranked in one block when computing quantiles.
VALUES_PER_BLOCK = 2**16


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[ColumnOrName],
    value: ColumnOrName,
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value`` for each group.

    ``block`` splits a group into consecutive blocks, and ``order_cols`` orders the rows within
    each. Every block is summed independently and offset by the total of the preceding blocks, so
    the group-wide sort sees only one row per block. With a value of 1, the running total is the
    row number.
    """
    df = df.withColumn("_block", block)
    block_cols = [*group_cols, "_block"]
    key_aliases = {name: f"_its_{name}" for name in block_cols}
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        df.groupBy(*block_cols)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *(F.col(name).alias(alias) for name, alias in key_aliases.items()),
            (F.sum("_sum").over(group_window.orderBy("_block")) - F.col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy(*block_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Plain equality would add a null filter to one side only, and Spark would then compute the
    # input twice instead of reusing its shuffle.
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return (
        df.withColumn("_within", F.sum(value).over(block_window))
        .join(offsets, join_condition)
        .withColumn("running_total", F.col("_offset") + F.col("_within"))
        .drop("_block", "_offset", "_within", *key_aliases.values())
    )


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Compute a ``rows`` count and any ``aggregates`` per group and distinct integer ``value``."""
    grouped = df.groupBy(*group_cols, column(value).alias("value"))
    return grouped.agg(F.count("*").alias("rows"), *aggregates)


def add_cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative row counts to the output of ``value_counts``."""
    # Centre blocks on zero so that small negative values do not add a second block to every group.
    block = F.floor(F.col("value") / VALUES_PER_BLOCK + 0.5)
    return running_total(counts, group_cols, block, ["value"], "rows")


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return cumulative counts of ``value``, to aggregate by the same groups with ``quantile``.

    Values are counted first, so shuffle size scales with cardinality rather than row count.
    """
    return add_cumulative_counts(value_counts(df, group_cols, value), group_cols)


def lower_quantile(fraction: float) -> Column:
    """Aggregate ``cumulative_value_counts`` to a quantile, using lower interpolation."""
    return _value_at(F.floor(_quantile_position(fraction)))


def quantile(fraction: float) -> Column:
    """Aggregate ``cumulative_value_counts`` to an exact quantile, using linear interpolation."""
    position = _quantile_position(fraction)
    lower = lower_quantile(fraction)
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _quantile_position(fraction: float) -> Column:
    return (F.col("group_total") - 1) * fraction


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("running_total") > position, F.col("value")))
