"""Exact top-k inner product search using dual cover trees.

Queries and data are each partitioned into compact blocks, with one ``CoverTree`` per block. The top
level of the dual-tree traversal runs as Spark joins. Each query tree is first searched against its
nearest data tree, giving a lower bound on each query's k-th score. It is then joined only to data
trees whose root-level upper bound reaches the smallest of those lower bounds. The rest of the
traversal runs inside tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.llm.corpus import deduplicate_by_id
from hailfare.llm.cover_tree import CoverTree, DualTreeSearch
from hailfare.operators.frames import create_local_df
from hailfare.storage.scratch import materialize, materialize_with_metrics

_MAX_PIVOTS = 1024
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_HIT_COLUMNS = ("query_block", "query_id", "vec_id", "score")
_CAN_REACH_LOWER_BOUND = """
    aggregate(zip_with(query.centre, data.centre, (a, b) -> a * b), 0D, (sum, term) -> sum + term)
    + query.radius * data.norm + data.radius * (query.norm + query.radius) >= query.worst
"""


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Return each query's top ``k`` inner products, given integer ``(vec_id, vector)`` rows.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by
    the smaller id, and the row with the query's own id is excluded. If there are fewer than ``k``
    candidates, all are returned. Vectors that are null, contain a null or could overflow a 64-bit
    score are dropped; the rest are zero-padded to the same dimension. The result is empty if either
    input is empty, other columns are ignored, and null and duplicate ids are handled by
    ``deduplicate_by_id``. ``block_rows`` affects only performance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    metrics = (F.count("*"), F.max(F.size("vector")))
    queries, (query_count, query_dim) = materialize_with_metrics(
        _clean_vectors(queries), *metrics
    )
    data, (data_count, data_dim) = materialize_with_metrics(
        _clean_vectors(data), *metrics
    )
    if not query_count or not data_count:
        return create_local_df(data.sparkSession, [], _RESULT_SCHEMA)
    queries, data = (
        _pad_vectors(df, max(query_dim, data_dim, 1)) for df in (queries, data)
    )

    data_pivots = _sample_pivots(data, ceil(data_count / block_rows))
    query_pivots = _sample_pivots(queries, ceil(query_count / block_rows))
    data_trees = _build_trees(data, data_pivots, data_pivots, block_rows).alias("data")
    query_trees = _build_trees(queries, query_pivots, data_pivots, block_rows)

    is_nearest = F.expr("query.home = data.cell AND data.piece = 0")
    unbounded_trees = query_trees.withColumn(
        "floors", F.lit(None).cast("map<long, double>")
    )
    initial_hits = materialize(
        _search(unbounded_trees.alias("query"), data_trees, is_nearest, k)
    )
    bounded_trees = _with_lower_bounds(query_trees, initial_hits, k).alias("query")
    remaining_hits = _search(
        bounded_trees, data_trees, ~is_nearest & F.expr(_CAN_REACH_LOWER_BOUND), k
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = initial_hits.union(remaining_hits).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicate_by_id(typed, "vec_id").filter(squared_norm < 0.99 * 2**63)


def _pad_vectors(df: DataFrame, dim: int) -> DataFrame:
    return df.withColumn(
        "vector", F.expr(f"vector || array_repeat(0L, {dim} - size(vector))")
    )


def _sample_pivots(df: DataFrame, n_pivots: int) -> np.ndarray:
    """Sample a bounded number of pivot vectors. They affect the partitioning but not the result."""
    sample = (
        df.orderBy(F.xxhash64("vec_id")).limit(min(n_pivots, _MAX_PIVOTS)).collect()
    )
    return np.unique(np.array([row["vector"] for row in sample], np.float64), axis=0)


def _build_trees(
    df: DataFrame, pivots: np.ndarray, data_pivots: np.ndarray, block_rows: int
) -> DataFrame:
    """Build a ``tree`` per block, with its root's bounding ball and nearest data pivot (``home``).

    The vectors nearest to a pivot form a cell, which is hash-partitioned into evenly sized blocks.
    """

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_pivots(pivots, _to_matrix(vectors)))

    def build_tree(block: pa.Table) -> pa.Table:
        vectors = _to_matrix(block["vector"].combine_chunks())
        tree = CoverTree.build(block["vec_id"].to_numpy(), vectors)
        centre = tree.vectors[tree.point[0]].astype(np.float64)
        summary = block.select(["cell", "piece"]).slice(0, 1).to_pylist()[0] | {
            "home": _find_nearest_pivots(data_pivots, centre[None])[0],
            "size": len(block),
            "centre": centre,
            "norm": np.linalg.norm(centre),
            "radius": tree.radius[0],
            "tree": tree.to_bytes(),
        }
        return pa.Table.from_pylist([summary])

    assigned = materialize(
        df.withColumn("cell", F.arrow_udf(assign_cells, "long")("vector"))
    )
    block_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("pieces")
    )
    with_block_counts = assigned.join(F.broadcast(block_counts), "cell")
    blocks = with_block_counts.withColumn(
        "piece", F.expr("pmod(xxhash64(vec_id), pieces)")
    )
    ball_schema = "centre array<double>, norm double, radius double"
    trees = blocks.groupBy("cell", "piece").applyInArrow(
        build_tree,
        f"cell long, piece long, home long, size long, {ball_schema}, tree binary",
    )
    return materialize(
        trees.withColumn("block", F.expr(f"piece * {_MAX_PIVOTS} + cell"))
    )


def _with_lower_bounds(query_trees: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add each query's current k-th score as ``floors`` and the tree-wide minimum as ``worst``."""
    hits_by_query = hits.groupBy(F.col("query_block").alias("block"), "query_id")
    kth_scores = hits_by_query.agg(
        F.min("score").cast("double").alias("floor"), F.count("*").alias("hits")
    )
    lower_bounds = F.map_from_entries(
        F.collect_list(F.struct("query_id", "floor"))
    ).alias("floors")
    tree_bounds = (
        kth_scores.filter(F.col("hits") == k).groupBy("block").agg(lower_bounds)
    )
    min_bound = F.when(
        F.size("floors") == F.col("size"), F.array_min(F.map_values("floors"))
    )
    joined = query_trees.join(tree_bounds, "block", "left")
    return materialize(joined.withColumn("worst", min_bound.otherwise(-np.inf)))


def _search(
    query_trees: DataFrame, data_trees: DataFrame, join_condition: Column, k: int
) -> DataFrame:
    """Search tree pairs whose roots satisfy ``join_condition``, sending only those to tasks."""
    pairs = query_trees.join(data_trees, join_condition).selectExpr(
        "query.block query_block", "data.block"
    )
    query_payloads = query_trees.selectExpr(
        "block AS query_block", "tree AS query_tree", "floors"
    )
    tree_pairs = materialize(pairs).join(query_payloads, "query_block")
    tree_pairs = tree_pairs.join(data_trees.select("block", "tree"), "block")
    # Pairs are compute-heavy for their size, so Spark must not coalesce these partitions by size.
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = tree_pairs.repartition(n_partitions, "query_block", "block")
    return repartitioned.mapInArrow(
        partial(_search_pairs, k), ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )


def _search_pairs(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_pylist()):
        query_tree, data_tree = (
            CoverTree.from_bytes(pair[name]) for name in ("query_tree", "tree")
        )
        bounds_by_query = dict(pair["floors"] or ())
        lower_bounds = np.array(
            [
                bounds_by_query.get(query_id, -np.inf)
                for query_id in query_tree.ids.tolist()
            ]
        )
        hits = DualTreeSearch(query_tree, data_tree, k, lower_bounds).hits()
        yield pa.record_batch(
            [np.full(len(hits), pair["query_block"]), *hits.T], names=_HIT_COLUMNS
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest_pivots(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ pivots.T - (pivots**2).sum(axis=1) / 2, axis=1)
