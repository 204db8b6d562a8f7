"""Plan bucket probes to find all fingerprints within a Hamming distance (Qin et al., 2018).

The 64 bits are split into parts, each with a threshold of at least -1. If the sum of
(threshold + 1) over all parts exceeds the distance, then two fingerprints within that distance are
within the threshold in at least one part. Any such allocation finds every neighbour, so each
fingerprint uses the one with the lowest estimated cost: it skips parts where its value is frequent
and searches a larger radius in the others.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_FINGERPRINT_BITS = 64
# Histograms cover slices of at most this many bits. Slices are assumed to be independent.
_SLICE_BITS = 11
# A probe is a shuffled row, which costs about as much as comparing this many candidates.
_PROBE_COST = 16
_ROWS_PER_BATCH = 2**18


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bit positions, split into slices.

    For each slice, ``shares[value, distance]`` is the fraction of all fingerprints at that Hamming
    distance from the value.
    """

    slices: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        """The bit positions in this part."""
        return np.concatenate(self.slices)

    @property
    def mask(self) -> int:
        """The bitmask of this part as a signed 64-bit integer."""
        return int(np.bitwise_or.reduce(np.int64(1) << self.bits))

    def costs(self, fingerprints: np.ndarray, population: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold, starting at -1."""
        num_distances = self.shares[0].shape[1]
        candidate_counts = np.tile(
            np.eye(1, num_distances) * population, (len(fingerprints), 1)
        )
        for bits, shares in zip(self.slices, self.shares, strict=True):
            distance_probs = shares[_extract_bits(fingerprints, bits)]
            candidate_counts = np.column_stack(
                [
                    (candidate_counts[:, : d + 1] * distance_probs[:, d::-1]).sum(
                        axis=1
                    )
                    for d in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [comb(len(self.bits), distance) for distance in range(num_distances)], float
        )
        return np.pad(
            np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitions for searching ``population`` distinct fingerprints up to ``max_distance``."""

    parts: list[BitPartition]
    population: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's lowest-cost thresholds, with one column per part."""
        costs = [part.costs(fingerprints, self.population) for part in self.parts]
        return allocate_thresholds(costs, self.max_distance + 1) - 1

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each row into one row per ``bucket`` that its ``fingerprint`` must probe."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, thresholds in zip(
                self.parts, self.thresholds(fingerprints).T, strict=True
            ):
                for distance in range(thresholds.max(initial=-1) + 1):
                    masks = _bit_flip_masks(part.bits, distance)
                    row_indices = np.flatnonzero(thresholds >= distance)
                    num_chunks = 1 + len(row_indices) * len(masks) // _ROWS_PER_BATCH
                    for chunk in np.array_split(row_indices, num_chunks):
                        buckets = (
                            (fingerprints[chunk, None] & part.mask) ^ masks
                        ).ravel()
                        repeated = batch.take(np.repeat(chunk, len(masks)))
                        yield repeated.append_column("bucket", pa.array(buckets))


def plan_probes(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> ProbePlan:
    """Partition the bits and build their histograms in two passes over the distinct fingerprints."""
    cooccurrences = _sum_counts(
        fingerprints,
        _count_bit_cooccurrences,
        (_FINGERPRINT_BITS + 1, _FINGERPRINT_BITS + 1),
    )
    population = int(cooccurrences[_FINGERPRINT_BITS, _FINGERPRINT_BITS])
    num_parts = num_parts or choose_part_count(population, max_distance)
    groups = partition_bits(
        cooccurrences[:_FINGERPRINT_BITS, :_FINGERPRINT_BITS] / max(population, 1),
        num_parts,
    )
    slices_by_part = [
        np.array_split(bits, ceil(len(bits) / _SLICE_BITS)) for bits in groups
    ]
    all_slices = [bits for slices in slices_by_part for bits in slices]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        extracted = (_extract_bits(values, bits) for bits in all_slices)
        return np.array(
            [
                np.bincount(slice_values, minlength=2**_SLICE_BITS)
                for slice_values in extracted
            ]
        )

    histograms = _sum_counts(
        fingerprints, compute_histograms, (len(all_slices), 2**_SLICE_BITS)
    )
    shares = (
        _sum_shares_by_distance(histogram / max(population, 1), max_distance)
        for histogram in histograms
    )
    parts = [
        BitPartition(slices, [next(shares) for _ in slices])
        for slices in slices_by_part
    ]
    return ProbePlan(parts, population, max_distance)


def choose_part_count(population: int, max_distance: int) -> int:
    """Choose two or three parts by estimated cost, assuming uniformly distributed fingerprints.

    Two parts need many more probes, but keep buckets small even with billions of fingerprints.
    """

    def estimate_cost(num_parts: int) -> float:
        bits_per_part = _FINGERPRINT_BITS // num_parts
        allocations = (
            len(chunk)
            for chunk in np.array_split(np.arange(max_distance + 1), num_parts)
        )
        num_probes = sum(
            comb(bits_per_part, distance)
            for units in allocations
            for distance in range(units)
        )
        return num_probes * (_PROBE_COST + population / 2**bits_per_part)

    return min((3, 2), key=estimate_cost)


def partition_bits(joint_probs: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Greedily group correlated bits into evenly sized parts, given their co-occurrence rates.

    This concentrates skew in a few parts, which threshold allocation can then avoid.
    """
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(_FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(np.arange(_FINGERPRINT_BITS), num_parts):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray], budget: int) -> np.ndarray:
    """Allocate ``budget`` units across parts, minimising each row's total ``costs[part][row, units]``."""
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])

    remaining = np.full(len(min_costs), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)])


def _sum_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape count matrices returned by ``count_fn`` over all fingerprints."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = np.zeros(shape, np.int64)
    for cell, total in partial_counts.groupBy("cell").sum("n").collect():
        totals.flat[cell] = total
    return totals


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An extra always-set bit gives the total row count."""
    bits = np.column_stack(
        [(values[:, None] >> np.arange(_FINGERPRINT_BITS)) & 1, np.ones(len(values))]
    )
    return (bits.T @ bits).astype(np.int64)


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _bit_flip_masks(bits: np.ndarray, num_flips: int) -> np.ndarray:
    """Return all masks with exactly ``num_flips`` of the given bits set."""
    masks = [
        sum(subset)
        for subset in combinations([1 << int(bit) for bit in bits], num_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _sum_shares_by_distance(shares: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(shares))[:, None]
    bits = np.arange(_SLICE_BITS)
    return np.column_stack(
        [
            shares[values ^ _bit_flip_masks(bits, distance)].sum(axis=1)
            for distance in range(max_distance + 1)
        ]
    )
