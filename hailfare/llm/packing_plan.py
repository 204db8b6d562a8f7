"""Compute packing patterns and their repeat counts by histogram packing (Krell et al., 2021).

Planning uses only the length histogram, so the problem size depends on the window rather than on
the size of the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Repeat counts are rounded to integers, so combinations with a smaller gain are not worth adding.
_MIN_IMPROVEMENT = 0.25


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence, in descending order, and the number of such sequences."""

    lengths: tuple[int, ...]
    repeats: int


class PackingPlan(NamedTuple):
    """The least-squares patterns, the greedy patterns, and the histogram of unassigned pieces."""

    solved: list[PackingPattern]
    greedy: list[PackingPattern]
    left_over: np.ndarray


def plan_packing(histogram: np.ndarray, depth: int, max_padding: int) -> PackingPlan:
    """Build a plan for ``histogram[n]`` pieces of each length n; the last index is the window size."""
    window = len(histogram) - 1
    remaining = histogram.copy()
    combinations = np.array(list(enumerate_exact_fits(window, depth, window)))
    combinations = combinations[
        ((combinations == 0) | (histogram[combinations] > 0)).all(axis=1)
    ]
    repeats = solve_repeat_counts(combinations, histogram)

    solved = []
    # Rounded-up counts may need more pieces than are available, so allocate them last.
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[
        np.argsort(np.round(repeats[selected]) - repeats[selected], kind="stable")
    ]:
        lengths = tuple(int(length) for length in combinations[index] if length)
        solved.append(_allocate_pieces(remaining, lengths, round(repeats[index])))
    greedy = list(_pack_greedily(remaining, max_padding))
    return PackingPlan(
        [pattern for pattern in solved if pattern.repeats], greedy, remaining
    )


def enumerate_exact_fits(
    capacity: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all tuples of ``depth`` descending lengths summing to ``capacity``; 0 means no piece."""
    if depth == 1:
        yield (capacity,)
        return
    for first in range(-(-capacity // depth), min(capacity, max_length) + 1):
        for rest in enumerate_exact_fits(capacity - first, depth - 1, first):
            yield (first, *rest)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares.

    Uses the Lawson-Hanson active set method. It selects no more combinations than there are
    lengths, so rounding error is small; a gradient method would spread tiny counts over all of them.
    """
    active_set = _ActiveSet(combinations, len(histogram))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    error = np.inf
    while len(combinations):
        residual = histogram - active_set.pieces()
        gains = sum(residual[lengths] for lengths in lengths_by_position)
        best = gains.argmax()
        previous_error = error
        error = residual @ residual
        if gains[best] < _MIN_IMPROVEMENT or error >= previous_error:
            break
        active_set.add(best, gains[best])
    return active_set.all_repeats()


class _ActiveSet:
    """The active combinations, stored in fixed slots, and the inverse of their Gram matrix."""

    def __init__(self, combinations: np.ndarray, num_slots: int):
        self._combinations = combinations
        self._seated = np.full(num_slots, -1)
        self._repeats = np.zeros(num_slots)
        self._inverse = np.zeros((num_slots, num_slots))

    def pieces(self) -> np.ndarray:
        """Return the number of pieces of each length used by the current solution."""
        lengths = self._combinations[self._seated]
        weights = (lengths > 0) * self._repeats[:, None]
        return np.bincount(lengths.ravel(), weights.ravel(), len(self._seated))

    def all_repeats(self) -> np.ndarray:
        """Return the repeat count of every combination, with 0 for inactive ones."""
        repeats = np.zeros(len(self._combinations))
        repeats[self._seated[self._seated >= 0]] = self._repeats[self._seated >= 0]
        return repeats

    def add(self, index: int, gain: float) -> None:
        """Activate a combination and move to the new optimum, removing any whose count reaches 0."""
        column = np.bincount(self._combinations[index], minlength=len(self._seated))
        column[0] = 0
        overlap = column[self._combinations[self._seated]].sum(axis=1) * (
            self._seated >= 0
        )
        direction = -overlap[overlap > 0] @ self._inverse[overlap > 0]
        schur_complement = column @ column + overlap @ direction
        if schur_complement < 1e-9:
            return
        slot = np.argmin(self._seated)
        self._seated[slot], direction[slot] = index, 1
        self._update_inverse(direction, 1 / schur_complement)
        optimum = self._repeats + direction * gain / schur_complement

        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = self._repeats[negative] / (
                self._repeats[negative] - optimum[negative]
            )
            self._repeats += step_sizes.min() * (optimum - self._repeats)
            slot = negative[step_sizes.argmin()]
            row = self._inverse[slot].copy()
            optimum -= row * optimum[slot] / row[slot]
            self._update_inverse(row, -1 / row[slot])
            self._inverse[slot] = self._inverse[:, slot] = optimum[slot] = (
                self._repeats[slot]
            ) = 0
            self._seated[slot] = -1
        self._repeats = optimum

    def _update_inverse(self, vector: np.ndarray, factor: float) -> None:
        # Update in small row blocks to stay in the CPU cache; most blocks are zero initially.
        for start in range(0, len(vector), 32):
            if (block := vector[start : start + 32]).any():
                self._inverse[start : start + 32] += (factor * block)[:, None] * vector


def _allocate_pieces(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> PackingPattern:
    """Allocate pieces for up to ``max_repeats`` sequences, decrementing ``remaining`` in place."""
    required = np.bincount(lengths, minlength=len(remaining))
    repeats = int(
        min(max_repeats, (remaining[required > 0] // required[required > 0]).min())
    )
    remaining -= repeats * required
    return PackingPattern(lengths, repeats)


def _pack_greedily(remaining: np.ndarray, max_padding: int) -> Iterator[PackingPattern]:
    """Pack pieces longest first, yielding patterns that leave at most ``max_padding`` tokens unused."""
    window = len(remaining) - 1
    for first_length in range(window, 0, -1):
        while remaining[first_length]:
            lengths = []
            capacity = window
            max_length = first_length
            while len(
                candidates := np.flatnonzero(remaining[: min(capacity, max_length) + 1])
            ):
                length = int(candidates[-1])
                lengths += [length] * int(min(remaining[length], capacity // length))
                capacity = window - sum(lengths)
                max_length = length - 1
            if capacity > max_padding:
                break
            yield _allocate_pieces(remaining, tuple(lengths), remaining[first_length])
