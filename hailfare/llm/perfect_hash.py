"""Minimal perfect hashing of 64-bit keys by hash and displace (Belazzougui et al., 2009).

Keys are hashed into buckets of about two. Each bucket stores one *pilot*, a seed that maps its keys
to slots without collisions. A singleton bucket encodes its slot directly as a negative pilot, which
fills the remaining slots without a search: n keys map to exactly the slots 0 to n - 1.
"""

from itertools import count

import numpy as np

from hailfare.llm.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (mix64(keys.view(np.uint64)) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot given its pilot. An unknown key maps to another key's slot."""
    displaced = mix64(keys.view(np.uint64) ^ mix64(pilots.astype(np.uint64)))
    return np.where(
        pilots < 0, ~pilots, (displaced % np.uint64(num_keys)).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map every key to a unique slot. Keys must be distinct."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    keys_by_bucket = keys[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, dtype=bool)

    # Place the largest buckets first, testing each pilot on all buckets of the same size at once.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pilot_candidates = count(1)
        while len(pending):
            pilots[pending] = next(pilot_candidates)
            bucket_keys = keys_by_bucket[
                bucket_starts[pending, None] + np.arange(bucket_size)
            ]
            slots = compute_slots(bucket_keys, pilots[pending, None], num_keys)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            is_collision_free = (
                (slot_counts[inverse.reshape(slots.shape)] == 1) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
