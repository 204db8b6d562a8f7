"""SimHash near-duplicate detection, using ``pigeonhole`` probes for exact Hamming distance search.

Fingerprints are deduplicated first, so a set of exact copies adds only one row to the search.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.llm.corpus import (
    materialize_in_small_batches,
    deduplicate_by_id,
    exclude_documents,
)
from hailfare.llm.expressions import text_or_empty
from hailfare.llm.pigeonhole import plan_probes
from hailfare.operators.components import connected_components
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
# Buckets up to this size are verified with a join. Larger ones could yield quadratic output.
_MAX_DIRECT_JOIN_ROWS = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its group's ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    group is a connected component, identified by its smallest id. ``num_parts`` and ``tile_rows``
    affect only performance; by default, ``choose_part_count`` decides how many parts to split the
    fingerprints into for the corpus.

    Texts with no words, including null texts, have fingerprint 0 and are grouped together. Long
    texts are hashed in full, tied bits are 0, empty input produces empty output, and other columns
    are ignored. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    fingerprint = F.arrow_udf(compute_fingerprints, "long")(
        F.col("text").cast("binary")
    )
    fingerprints_df = materialize_in_small_batches(
        texts.select("doc_id", fingerprint.alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    roots = connected_components(
        link_fingerprints(nodes, max_distance, num_parts, tile_rows)
    )
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return fingerprints_df.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups.filter("doc_id <> component_id"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def link_fingerprints(
    nodes: DataFrame, max_distance: int, num_parts: int | None, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` so that nodes within ``max_distance`` bits share a component."""
    plan = plan_probes(nodes, max_distance, num_parts)
    nodes = nodes.select("node", "fingerprint")
    probes = nodes.mapInArrow(plan.probes, "node long, fingerprint long, bucket long")
    buckets = F.array(
        *(F.col("fingerprint").bitwiseAND(part.mask) for part in plan.parts)
    )
    members = nodes.withColumn("bucket", F.explode(buckets))
    bucket_sizes = members.groupBy("bucket").count()
    oversized_buckets = broadcast_if_small(
        bucket_sizes.filter(F.col("count") > _MAX_DIRECT_JOIN_ROWS).select("bucket")
    )

    small_bucket_members = members.join(oversized_buckets, "bucket", "left_anti").toDF(
        "bucket", "b", "other"
    )
    verified_pairs = probes.join(small_bucket_members, "bucket").filter(
        f"node > b AND bit_count(fingerprint ^ other) <= {max_distance}"
    )
    tile_inputs = (
        materialize(df.join(oversized_buckets, "bucket", "left_semi"))
        for df in (probes, members)
    )
    spanning_edges = _link_in_tiles(*tile_inputs, max_distance, tile_rows)
    return verified_pairs.selectExpr("node AS a", "b").union(spanning_edges)


def _link_in_tiles(
    probes: DataFrame, members: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Find edges by splitting each bucket into tiles with bounded probe and member counts."""

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{axis}s")
        )

    grid_sizes = broadcast_if_small(
        count_tiles(probes, "row").join(count_tiles(members, "column"), "bucket")
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        salted_df = df.join(grid_sizes, "bucket").withColumn(
            hash_axis, F.expr(f"pmod(xxhash64(node), {hash_axis}s)")
        )
        replicated_df = salted_df.withColumn(
            replicate_axis, F.expr(f"explode(sequence(0, {replicate_axis}s - 1))")
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "bucket", "row", "column"
        )

    tiles = group_by_tile(probes, "row", "column").cogroup(
        group_by_tile(members, "column", "row")
    )
    return tiles.applyInArrow(
        partial(_find_spanning_edges, max_distance), "a long, b long"
    )


def _find_spanning_edges(
    max_distance: int, probes: pa.Table, members: pa.Table
) -> pa.Table:
    """Verify a tile's candidate pairs and link each node to the smallest in its local component."""
    diff_bits = (
        probes["fingerprint"].to_numpy()[:, None] ^ members["fingerprint"].to_numpy()
    )
    rows, columns = np.nonzero(
        np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
    )
    all_nodes = np.concatenate([probes["node"].to_numpy(), members["node"].to_numpy()])
    nodes, node_indices = np.unique(all_nodes, return_inverse=True)
    left = node_indices[rows]
    right = node_indices[len(probes) + columns]
    roots = np.arange(len(nodes))
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])
