"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from typing import NamedTuple

import numpy as np

from marklake.llm.batches import GOLDEN_RATIO_64, mix64

_KEYS_PER_BUCKET = 2


class PerfectHash(NamedTuple):
    """Maps n known 64-bit keys to distinct slots 0 to n - 1. Unknown keys map to arbitrary slots.

    Each bucket stores either the displacement to hash its keys with or, for a single key, the
    bitwise complement of its slot.
    """

    displacements: np.ndarray
    size: int

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        entries = self.displacements[keys % np.uint64(len(self.displacements))]
        return np.where(
            entries < 0, ~entries, _displaced_slots(keys, entries, self.size)
        )


def build_perfect_hash(keys: np.ndarray) -> PerfectHash:
    """Place the largest buckets first, then assign the remaining slots to single-key buckets."""
    size = len(keys)
    if len(np.unique(keys)) != size:
        raise ValueError("a perfect hash needs distinct keys")
    displacements = np.zeros(size // _KEYS_PER_BUCKET + 1, np.int32)
    buckets = (keys % np.uint64(len(displacements))).astype(np.int64)
    bucket_sizes = np.bincount(buckets)[buckets]
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while pending.size:
            # Try all pending buckets at once. A bucket is placed only if none of its keys collide.
            slots = _displaced_slots(
                keys[pending], displacements[buckets[pending]], size
            )
            collisions = occupied[slots] | (np.bincount(slots)[slots] > 1)
            colliding_buckets = np.unique(buckets[pending[collisions]])
            must_retry = np.isin(buckets[pending], colliding_buckets)
            occupied[slots[~must_retry]] = True
            displacements[colliding_buckets] += 1
            pending = pending[must_retry]
    displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
    return PerfectHash(displacements, size)


def _displaced_slots(
    keys: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    return (
        mix64(keys + displacements.astype(np.uint64) * GOLDEN_RATIO_64)
        % np.uint64(size)
    ).astype(np.int64)
