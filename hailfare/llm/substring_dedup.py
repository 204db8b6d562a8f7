"""Exact substring deduplication: remove long repeated byte strings using a suffix array.

The suffix array is distributed. ``anchors`` partitions suffixes so that those with equal prefixes
share a bucket, each task sorts its buckets with ``suffix_sort``, and adjacent suffixes that tie are
duplicates. Hashes only determine bucketing; equality is checked on the actual bytes.

Three optimizations bound the work. A segment that is alone in its bucket has no match, so its text
is never shuffled to that bucket. Identical segments are counted and sorted only once. Buckets that
are still oversized, such as those for a very common line, are repartitioned with longer anchors.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.anchors import SEGMENT_SCHEMA, cut_stretches
from hailfare.llm.arrays import (
    split_batches_by_size,
    align_batches_to_groups,
    concat_ranges,
    run_bounds,
    to_bytes,
)
from hailfare.llm.corpus import deduplicate_by_id
from hailfare.llm.expressions import let, text_or_empty
from hailfare.llm.suffix_sort import rank_suffixes
from hailfare.operators.frames import union_all
from hailfare.operators.joins import broadcast_if_small
from hailfare.session import changed_settings
from hailfare.storage.scratch import materialize, short_lived

_INITIAL_ANCHOR_BYTES = 32
_SUFFIXES_PER_PIECE = 2**14
_SORT_BATCH_BYTES = 2**18
# Every step below is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_suffixes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns each ``doc_id`` with its UTF-8 length ``n_bytes``, the maximal ``removed`` spans as
    ``(start, end)`` byte offsets, and the ``kept`` bytes, which may end mid-character. Matches may
    overlap but never cross document boundaries. All occurrences are removed, so identical texts of
    at least ``min_bytes`` become empty. No task sorts a bucket larger than ``max_bucket_suffixes``.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are split across tasks. Empty input produces empty output, and other columns are ignored. Null
    and duplicate ids are handled by ``deduplicate_by_id``.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte")
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    texts = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    with changed_settings(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF
    ), short_lived() as outer_scope:
        spans = union_all(
            _find_repeated_spans(
                _split_texts(texts, min_bytes), min_bytes, max_bucket_suffixes
            )
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        with outer_scope():
            merged_spans = broadcast_if_small(
                spans.groupBy("doc_id").agg(
                    let(sorted_spans, _merge_spans).alias("removed")
                )
            )

    texts_with_spans = texts.join(merged_spans, "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    remaining_bytes = let(
        F.col("bytes"), lambda data: _remove_spans(data, F.col("removed"))
    )
    size = F.length("bytes").cast("long")
    return texts_with_spans.select(
        "doc_id", size.alias("n_bytes"), "removed", remaining_bytes.alias("kept")
    )


def _split_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one chunk."""

    def split_into_chunks(data: Column) -> Column:
        def extract_chunk(start: Column) -> Column:
            chunk = data.substr(start + 1, F.lit(_SUFFIXES_PER_PIECE + window - 1))
            return F.struct(start.cast("long").alias("start"), chunk.alias("bytes"))

        starts = F.sequence(
            F.lit(0), F.length(data) - window, F.lit(_SUFFIXES_PER_PIECE)
        )
        return F.when(F.length(data) >= window, F.transform(starts, extract_chunk))

    return texts.select("doc_id", F.inline(let(F.col("bytes"), split_into_chunks)))


def _find_repeated_spans(
    chunks: DataFrame, window: int, max_bucket_suffixes: int
) -> Iterator[DataFrame]:
    """Yield ``(doc_id, start, end)`` spans per anchor length; together they cover all repeats."""
    anchor_bytes = min(_INITIAL_ANCHOR_BYTES, (window + 1) // 2)
    while True:
        segments = materialize(_find_candidate_segments(chunks, window, anchor_bytes))
        # Once the anchor covers the whole window, each bucket holds one distinct string.
        if anchor_bytes == window:
            yield _find_spans_by_suffix_sort(segments, window)
            return
        oversized_buckets = broadcast_if_small(
            _find_oversized_buckets(segments, window, max_bucket_suffixes)
        )
        yield _find_spans_by_suffix_sort(
            segments.join(oversized_buckets, "bucket", "left_anti"), window
        )
        if oversized_buckets.isEmpty():
            return
        chunks = segments.join(oversized_buckets, "bucket", "left_semi").drop("bucket")
        anchor_bytes = window - (window - anchor_bytes) // 3


def _find_candidate_segments(
    chunks: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return ``(bucket, doc_id, start, bytes)`` for segments whose anchor occurs more than once."""
    segments = materialize(
        chunks.mapInArrow(partial(cut_stretches, window, anchor_bytes), SEGMENT_SCHEMA)
    )
    anchor_counts = segments.groupBy("bucket").agg(F.sum("anchors").alias("anchors"))
    candidate_buckets = materialize(
        anchor_counts.filter("anchors > 1").select("bucket")
    )
    candidates_by_chunk = segments.join(
        candidate_buckets, "bucket", "left_semi"
    ).groupBy("doc_id", "start")
    candidate_lists = candidates_by_chunk.agg(
        F.collect_list(F.struct("bucket", "skipped", "suffixes")).alias("wanted")
    )
    exploded_df = chunks.join(materialize(candidate_lists), ["doc_id", "start"]).select(
        "*", F.inline("wanted")
    )
    return exploded_df.selectExpr(
        "bucket",
        "doc_id",
        "start + skipped AS start",
        f"substring(bytes, int(skipped + 1), int(suffixes + {window - 1})) AS bytes",
    )


def _find_oversized_buckets(
    segments: DataFrame, window: int, max_bucket_suffixes: int
) -> DataFrame:
    suffix_count = (F.length("bytes") - window + 1).alias("suffixes")
    distinct_segments = segments.select(
        "bucket", F.xxhash64("bytes"), suffix_count
    ).distinct()
    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        F.sum("suffixes").alias("suffixes")
    )
    return bucket_sizes.filter(F.col("suffixes") > max_bucket_suffixes).select("bucket")


def _find_spans_by_suffix_sort(segments: DataFrame, window: int) -> DataFrame:
    digest = F.unhex(F.sha2("bytes", 256)).alias("digest")
    segment_counts = segments.groupBy("bucket", "bytes").count()
    partitioned_df = (
        segment_counts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("*", digest)
    )
    repeats = partitioned_df.mapInArrow(
        partial(_find_repeats, window), "digest binary, first long, last long"
    )
    occurrences = segments.select("doc_id", "start", digest).join(
        materialize(repeats), "digest"
    )
    return occurrences.selectExpr(
        "doc_id", "start + first AS start", f"start + last + {window} AS end"
    )


def _find_repeats(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``first`` and ``last`` offsets of each run of suffixes with duplicated prefixes."""
    for batch in align_batches_to_groups(
        split_batches_by_size(batches, "bytes", _SORT_BATCH_BYTES), "bucket"
    ):
        data, bounds = to_bytes(batch["bytes"])
        suffix_counts = np.diff(bounds) - window + 1
        row_indices = np.repeat(np.arange(len(batch)), suffix_counts)
        starts = concat_ranges(bounds[:-1], suffix_counts)
        bucket_sizes = np.add.reduceat(
            suffix_counts, run_bounds(batch["bucket"].to_numpy())[:-1]
        )

        ranks = rank_suffixes(data, starts, bucket_sizes, window)
        is_repeated = (
            np.bincount(ranks, batch["count"].to_numpy()[row_indices])[ranks] > 1
        )
        repeat_indices = np.flatnonzero(is_repeated)
        runs = run_bounds(
            repeat_indices
            + row_indices[repeat_indices]
            - np.arange(len(repeat_indices))
        )
        first_indices = repeat_indices[runs[:-1]]
        last_indices = repeat_indices[runs[1:] - 1]
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices[first_indices]),
                "first": starts[first_indices] - bounds[row_indices[first_indices]],
                "last": starts[last_indices] - bounds[row_indices[last_indices]],
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. The fixed window size means ends are sorted too."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier["end"] < later["start"], F.lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(F.get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, F.get(spans, index + 1))
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` without the bytes covered by the sorted spans."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    parts = F.zip_with(
        starts, ends, lambda start, end: data.substr(start + 1, end - start)
    )
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    return F.concat_ws("", parts.cast("array<string>")).cast("binary")
