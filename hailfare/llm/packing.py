"""Pack documents into training sequences using non-negative least squares.

Documents are split into full-window pieces and one shorter remainder. ``packing_plan`` uses the
length histogram to decide which lengths share a sequence, reserving a slot for every (length, rank)
pair. A piece therefore only needs its rank among pieces of the same length to look up its sequence,
and each task processes only its own rows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.llm.arrays import concat_ranges, to_binary
from hailfare.llm.corpus import materialize_in_small_batches
from hailfare.llm.expressions import text_or_empty
from hailfare.llm.packing_plan import PackingPlan, plan_packing
from hailfare.llm.ranking import compute_block_offsets
from hailfare.llm.tokenizing import Vocabulary, encode_batches
from hailfare.operators.frames import create_local_df
from hailfare.operators.joins import broadcast_if_small

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, block long, in_block long"
# Pieces ranked in [first_rank, end_rank) form contiguous groups of size `abreast`, one per sequence.
# The first group starts at `position`, a global token offset across all sequences.
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, position long, abreast long, method string"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    depth: int = 3,
    max_padding: int = 4,
) -> DataFrame:
    """Tokenize each ``text`` and assign its pieces to sequences of ``window`` tokens.

    Returns one row per piece with its ``doc_id``, ``start`` within the document's ``doc_tokens``,
    ``length``, binary ``ids``, and a ``sequence_id`` and ``offset`` (both zero-based, without gaps).
    ``method`` is the packing strategy: ``least_squares`` combines up to ``depth`` pieces to fill a
    window exactly; ``greedy`` leaves at most ``max_padding`` tokens unused; and ``overflow``
    concatenates the rest and splits it at window boundaries. The number of combinations grows as
    ``window ** (depth - 1)``, so windows of many thousands of tokens need a depth of 2.

    Each row is a separate document, so duplicate rows and null ids are preserved. Null or empty
    text encodes to just the end token, empty input yields no pieces, and extra columns are ignored.
    Pieces of equal length are assigned in input order.
    """
    if window < 1 or depth < 1:
        raise ValueError("The window and the depth must be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pieces = materialize_in_small_batches(
        texts.mapInArrow(partial(_encode_and_split, vocabulary, window), _PIECE_SCHEMA)
    )
    block_offsets = broadcast_if_small(
        compute_block_offsets(pieces, ["length"], "block", F.lit(1))
    )

    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, count in (
        block_offsets.filter("before = 0").select("length", "group_total").collect()
    ):
        histogram[length] = count
    plan = plan_packing(histogram, depth, max_padding)
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the piece count.
    placements = F.broadcast(
        create_local_df(
            docs.sparkSession, _generate_placements(plan, window), _PLACEMENT_SCHEMA
        )
    )

    ranked = pieces.join(block_offsets, ["length", "block"]).selectExpr(
        "*", "before + in_block AS rank"
    )
    placed = ranked.join(placements, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    rank_offset = "(rank - first_rank)"
    position = F.expr(
        f"position + ({rank_offset} div abreast) * {window} + {rank_offset} % abreast * length"
    )
    return _split_at_sequence_boundaries(
        placed.withColumn("position", position), window, vocabulary
    )


def assemble_sequences(
    pieces: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    pad_id: int | None = None,
) -> DataFrame:
    """Return binary ``ids``, unpadded ``n_tokens`` and ``piece_offsets`` for each ``sequence_id``.

    Sequences are padded to ``window`` with ``pad_id`` (the end token by default), unless their
    length is a power of two: those can be batched by length without padding.
    """
    pad_bytes = np.array(
        vocabulary.end_id if pad_id is None else pad_id, vocabulary.dtype
    ).tobytes()
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(
        F.rpad(ids, window * len(pad_bytes), F.lit(pad_bytes))
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", offsets)


def _encode_and_split(
    vocabulary: Vocabulary, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split one partition's documents, ranking the pieces within each length."""
    running_counts = np.zeros(window + 1, dtype=np.int64)
    for batch, ids, doc_bounds in encode_batches(batches, vocabulary):
        doc_lengths = np.diff(doc_bounds)
        piece_counts = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * window
        piece_bounds = np.append(doc_bounds[doc_indices] + starts, len(ids))
        lengths = np.diff(piece_bounds)

        counts = np.bincount(lengths, minlength=window + 1)
        local_ranks = np.empty_like(lengths)
        local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary(ids, piece_bounds).cast(pa.binary()),
                "block": np.full(len(lengths), TaskContext.get().partitionId()),
                "in_block": local_ranks,
            }
        )


def _generate_placements(plan: PackingPlan, window: int) -> Iterator[tuple]:
    """Yield rows matching ``_PLACEMENT_SCHEMA`` for a packing plan."""
    next_rank, num_sequences = Counter(), 0
    for method, patterns in (("least_squares", plan.solved), ("greedy", plan.greedy)):
        for lengths, repeats in patterns:
            position = num_sequences * window
            for length, group_size in Counter(lengths).items():
                end_rank = next_rank[length] + group_size * repeats
                yield length, next_rank[length], end_rank, position, group_size, method
                next_rank[length] = end_rank
                position += group_size * length
            num_sequences += repeats

    position = num_sequences * window
    for length, count in enumerate(plan.left_over.tolist()):
        if count:
            yield length, next_rank[length], next_rank[
                length
            ] + count, position, count, "overflow"
            position += count * length


def _split_at_sequence_boundaries(
    placed: DataFrame, window: int, vocabulary: Vocabulary
) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting pieces that span a boundary."""
    token_bytes = np.dtype(vocabulary.dtype).itemsize
    head_length = f"least(length, {window} - position % {window})"
    splits = F.expr(
        f"stack(2, 0L, {head_length}, {head_length}, length - {head_length})"
    )
    parts = placed.select("*", splits.alias("skipped", "taken")).filter("taken > 0")
    return parts.selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int(skipped * {token_bytes} + 1), int(taken * {token_bytes})) AS ids",
        "doc_tokens",
        f"(position + skipped) div {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
        "method",
    )
