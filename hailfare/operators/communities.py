"""Refine graph communities by optimizing modularity with Louvain-style moves."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailfare.operators.dedup import first_per_key
from hailfare.storage.scratch import IterationCheckpointer


@dataclass(frozen=True)
class _CommunityPartition:
    """A graph partition with its modularity and the number of moves that would improve it.

    ``movers`` has one row per ``node`` with its ``community``, plus a null-node row representing
    each whole community. Each row holds the best ``target`` community and its modularity ``gain``.
    """

    movers: DataFrame
    modularity: float
    good_moves: int

    def labels(self) -> DataFrame:
        return self.movers.filter("node IS NOT NULL").select("node", "community")


def refine_communities(
    edges: DataFrame, labels: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Refine ``labels`` ``(node, community)`` until no move or merge gains more than ``min_gain``.

    ``edges`` ``(node, neighbour, weight)`` must hold each edge in both directions, with integer
    weights and no self-loops. Each iteration applies every node's best move and every community's
    best merge simultaneously. Moves can conflict, so if modularity does not improve, it retries with
    fewer, down to the single best move, which is guaranteed to help. The algorithm is deterministic.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return labels
    # Checkpoint trials separately so that a rejected one does not evict the current partition.
    weights_ckpt = IterationCheckpointer()
    current_ckpt = IterationCheckpointer()
    trial_ckpt = IterationCheckpointer()
    current = _evaluate_partition(
        _community_edge_weights(edges, labels, total_weight, weights_ckpt),
        min_gain,
        current_ckpt,
    )
    num_moves = current.good_moves
    while num_moves:
        moves = current.movers.filter(F.col("gain") > min_gain)
        if num_moves < current.good_moves:
            moves = moves.orderBy(F.desc("gain"), "community", "node").limit(num_moves)
        trial = _evaluate_partition(
            _community_edge_weights(
                edges, _apply_moves(current.labels(), moves), total_weight, weights_ckpt
            ),
            min_gain,
            trial_ckpt,
        )
        if num_moves == 1 or trial.modularity > current.modularity + min_gain:
            current, num_moves = trial, trial.good_moves
            current_ckpt, trial_ckpt = trial_ckpt, current_ckpt
        else:
            num_moves = max(1, num_moves // 4)
    return current.labels()


def _community_edge_weights(
    edges: DataFrame,
    labels: DataFrame,
    total_weight: int,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    labelled = edges.join(labels, "node").join(
        labels.toDF("neighbour", "target"), "neighbour"
    )
    levels = [["community", "target", "node"], ["community", "target"]]
    # "tie" is the fraction of total edge weight from a node or community to the target community.
    weights = labelled.groupingSets(levels, *levels[0]).agg(
        (F.sum("weight") / total_weight).alias("tie")
    )
    return checkpointer.store(weights)[0]


def _evaluate_partition(
    weights: DataFrame, min_gain: float, checkpointer: IterationCheckpointer
) -> _CommunityPartition:
    volumes = weights.filter("node IS NULL").groupBy("community").agg(F.sum("tie"))

    window = Window.partitionBy("community", "node")
    degree = F.sum("tie").over(window)
    internal_weight = F.sum(F.expr("IF(target = community, tie, 0)")).over(window)
    is_community = F.col("node").isNull()
    lost_weight = F.when(is_community, 0).otherwise(internal_weight)
    volume_delta = F.col("target_volume") - F.col("own_volume") + degree
    # Merge in one direction only; otherwise two communities would just swap labels.
    is_valid_move = F.expr("IF(node IS NULL, target < community, target <> community)")
    gain = F.when(
        is_valid_move,
        F.round(2 * (F.col("tie") - lost_weight - degree * volume_delta), 12),
    )

    candidates = (
        weights.join(volumes.toDF("community", "own_volume"), "community")
        .join(volumes.toDF("target", "target_volume"), "target")
        .withColumns(
            {
                "gain": gain,
                "modularity": F.when(is_community, internal_weight - degree**2),
            }
        )
    )
    best_moves = first_per_key(
        candidates, ["community", "node"], [F.desc("gain"), "target"]
    )
    moves, (modularity, num_improving_moves) = checkpointer.store(
        best_moves.select("community", "node", "target", "gain", "modularity"),
        F.sum("modularity"),
        F.count_if(F.col("gain") > min_gain),
    )
    return _CommunityPartition(moves, round(modularity, 12), num_improving_moves)


def _apply_moves(labels: DataFrame, moves: DataFrame) -> DataFrame:
    for join_key, is_merge in (("node", False), ("community", True)):
        targets = moves.filter(F.col("node").isNull() == is_merge).select(
            join_key, "target"
        )
        labels = labels.join(targets, join_key, "left")
        labels = labels.select(
            "node", F.coalesce("target", "community").alias("community")
        )
    return labels
