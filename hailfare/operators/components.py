"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.storage.scratch import IterationCheckpointer

# With k pointer jumps per pass, each pass reduces tree depth by a factor of k + 1.
_POINTER_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its component's minimum, ``root``.

    Nodes may be of any orderable type. Each pass hooks nodes to their smallest neighbour, compresses
    the resulting trees, and repeats on the remaining edges between trees. A chain of n nodes takes
    O(log n) passes, and no step collects a whole component into one task.
    """
    roots = None
    checkpointer = IterationCheckpointer()
    edges, _ = checkpointer.store(_normalize_edges(edges))
    while True:
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        parents = _compress_paths(parents)
        roots = (
            parents
            if roots is None
            else _follow_pointers(roots, "root", parents).unionByName(parents)
        )

        cross_edges = _normalize_edges(
            _follow_pointers(_follow_pointers(edges, "a", parents), "b", parents)
        )
        edges, (edge_count,) = checkpointer.store(cross_edges, F.count("*"))
        if not edge_count:
            return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a <> b")


def _follow_pointers(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    joined = df.join(
        parents.select("node", "root").toDF(node_col, "_target"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).select(
        *df.columns
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at the root of its tree."""
    checkpointer = IterationCheckpointer()
    parents, _ = checkpointer.store(parents)
    while True:
        compressed = parents
        for _ in range(_POINTER_JUMPS_PER_PASS):
            compressed = _follow_pointers(
                compressed.withColumn("_before", F.col("root")), "root", parents
            )
        compressed, (has_changed,) = checkpointer.store(
            compressed, F.expr("any(root <> _before)")
        )
        parents = compressed.drop("_before")
        if not has_changed:
            return parents
