"""All-pairs shortest paths by path doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.storage.scratch import IterationCheckpointer

# A path's cost and leg count are packed into one integer, with the leg count in the low bits.
# Finding the best path is then a plain hash aggregation that breaks cost ties by fewest legs.
_LEG_BITS = 20


def cheapest_paths(edges: DataFrame) -> DataFrame:
    """Return the cheapest ``(source, target, cost, legs)`` per connected pair of distinct nodes.

    ``edges`` has one row per ``(source, target)`` with a positive integer ``cost``. Once all best
    paths of up to n legs are known, every longer best path of up to 2n legs is one of exactly n
    legs followed by a known one. The iteration count is thus logarithmic in the longest path.
    """
    packed_cost = F.col("price")
    leg_count = packed_cost.bitwiseAND(2**_LEG_BITS - 1).cast("int")
    best_paths = edges.select(
        "source", "target", (F.col("cost") * 2**_LEG_BITS + 1).alias("price")
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    max_legs = 1
    can_extend = True
    checkpointer = IterationCheckpointer()
    while can_extend:
        # The join has a large fan-out, so repartition its input even when it is small.
        prefixes = best_paths.filter(leg_count == max_legs).repartition(
            num_partitions, "source"
        )
        extended_paths = (
            prefixes.toDF("source", "via", "head_price")
            .join(best_paths.withColumnRenamed("source", "via"), "via")
            .select(
                "source", "target", (F.col("head_price") + packed_cost).alias("price")
            )
        )
        candidates = best_paths.unionByName(extended_paths.filter("source <> target"))
        max_legs *= 2
        best_paths, (can_extend,) = checkpointer.store(
            candidates.groupBy("source", "target").agg(
                F.min(packed_cost).alias("price")
            ),
            F.bool_or(leg_count == max_legs),
        )
    cost = F.shiftright(packed_cost, _LEG_BITS)
    return best_paths.select(
        "source", "target", cost.alias("cost"), leg_count.alias("legs")
    )
