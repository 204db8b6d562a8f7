"""Partition corpus suffixes by minimizer so that suffixes with the same prefix share a bucket.

A suffix's window is its first ``window`` bytes. Its *anchor* is the substring of the window with
the smallest hash (a minimizer; Roberts et al., 2004), so identical windows have identical anchors
regardless of position. Adjacent suffixes usually share an anchor, so a whole *segment* of them is
shuffled to its bucket as one short substring instead of one window per suffix.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from hailfare.llm.arrays import split_batches_by_size, to_bytes

# ``anchors`` is greater than 1 when periodic text repeats the anchor within a segment.
SEGMENT_SCHEMA = (
    "doc_id long, start long, skipped long, suffixes long, bucket long, anchors long"
)

# Small enough for a chunk's hashes to fit in the CPU cache.
_CHUNK_BYTES = 2**15
_PERIODIC_SEGMENT_LENGTH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_stretches(
    window: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split ``(doc_id, start, bytes)`` rows of at least one window into ``SEGMENT_SCHEMA`` rows.

    A segment covers ``suffixes`` consecutive suffixes, from byte offset ``skipped`` of its row.
    """
    for batch in batches:
        chunks = split_batches_by_size([batch], "bytes", _CHUNK_BYTES)
        if segments := [
            _build_segments(chunk, window, anchor_bytes) for chunk in chunks
        ]:
            yield pa.concat_batches(segments)


def _build_segments(
    chunk: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, bounds = to_bytes(chunk["bytes"])
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _leftmost_minima(hashes, window - anchor_bytes + 1)

    # Find runs of suffixes that share an anchor, dropping windows that cross a row boundary.
    limits = bounds[1:] - window + 1
    is_boundary = np.ones(len(anchors) + 1, dtype=bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1:-1])
    is_boundary[bounds[:-1]] = is_boundary[limits] = True
    run_bounds = np.flatnonzero(is_boundary)
    row_idx = bounds.searchsorted(run_bounds[:-1], side="right") - 1
    valid = run_bounds[:-1] < limits[row_idx]
    starts = run_bounds[:-1][valid]
    lengths = np.diff(run_bounds)[valid]
    row_idx = row_idx[valid]
    buckets = hashes[anchors[starts]].view(np.int64)
    offsets = starts - bounds[row_idx]

    # Merge adjacent runs: in periodic text the anchor moves every few bytes but keeps its value.
    keys = np.stack([row_idx, buckets, offsets // _PERIODIC_SEGMENT_LENGTH])
    first_runs = np.flatnonzero(
        np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].to_numpy()[row_idx[first_runs]],
            "start": chunk["start"].to_numpy()[row_idx[first_runs]],
            "skipped": offsets[first_runs],
            "suffixes": np.add.reduceat(lengths, first_runs),
            "bucket": buckets[first_runs],
            "anchors": np.diff(first_runs, append=len(starts)),
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position using prefix doubling."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    while span < length:
        step = min(span, length - span)
        hashes ^= hashes >> np.uint64(32)
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
        span += step
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of hashes, comparing the upper 32 bits."""
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)
