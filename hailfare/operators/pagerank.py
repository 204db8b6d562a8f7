"""PageRank by power iteration, implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Iterations between checkpoints. The teleport mass is computed once per checkpointed pass.
_STEPS_PER_PASS = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from distinct ``(source, target, weight)`` edges.

    The random walk follows an edge with probability ``damping``. Otherwise, and always at a
    dangling node, it teleports to a random node. Iteration stops when the L1 change over one pass
    is below ``tolerance``. Scores sum to 1.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, leaving)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("leaving").alias("leaving"))
    node_metrics = F.count("*"), F.expr("count_if(leaving = 0)")
    nodes, (node_count, dangling_mass) = materialize_with_metrics(nodes, *node_metrics)
    transition_prob = (damping * F.col("weight") / F.col("leaving")).alias("share")
    links = edges.withColumnRenamed("source", "node").join(nodes, "node")
    links = materialize(links.select("node", "target", transition_prob))

    scores = nodes.selectExpr("node", "1D AS score")
    total = node_count
    checkpointer = IterationCheckpointer()
    delta = node_count
    while delta >= tolerance:
        previous_scores = scores = _normalize_scores(scores, total)
        teleport_mass = (1 - damping + damping * dangling_mass / total) / node_count
        for _ in range(_STEPS_PER_PASS):
            edge_contribs = links.join(scores, "node").selectExpr(
                "target node", "share * score AS score"
            )
            contribs = edge_contribs.union(nodes.select("node", F.lit(teleport_mass)))
            scores = contribs.groupBy("node").agg(F.sum("score").alias("score"))
        comparison = scores.join(previous_scores.toDF("node", "before"), "node").join(
            nodes, "node"
        )
        metrics = (
            "sum(score)",
            "sum(IF(leaving = 0, score, 0))",
            "sum(abs(score - before))",
        )
        scores, (total, dangling_mass, delta) = checkpointer.store(
            comparison, *map(F.expr, metrics)
        )
    return _normalize_scores(scores, total)


def _normalize_scores(scores: DataFrame, total: float) -> DataFrame:
    return scores.select("node", F.try_divide("score", F.lit(total)).alias("score"))
