"""A minimal perfect hash function that maps n known keys to the slots 0 to n - 1.

Keys are hashed into small buckets. Each bucket stores a pilot: the index of the hash function that
maps all its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and
compress", 2009). A lookup reads a single pilot. Each key is given as two 64-bit hashes.
"""

from __future__ import annotations

import itertools

import numpy as np

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for `key_count` keys."""
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's bucket, which is the index of its pilot."""
    return (_mix_hashes(keys[:, 0]) % np.uint64(bucket_count(key_count))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key collides with some known key."""
    hashes = _mix_hashes(
        keys[:, 0] + _mix_hashes(keys[:, 1] + pilots.astype(np.uint64))
    )
    # Singleton buckets need no search: a negative pilot encodes the slot directly.
    return np.where(
        pilots < 0, ~pilots, (hashes % np.uint64(key_count)).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys, placing large buckets first while most slots are free."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    by_bucket = buckets.argsort(kind="stable")
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending = by_bucket[sizes[buckets[by_bucket]] == size].reshape(-1, size)
        for pilot in itertools.count():
            if not len(pending):
                break
            slots = compute_slots(keys[pending.ravel()], np.array([pilot]), len(keys))
            is_first_occurrence = np.zeros(len(slots), bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                (is_first_occurrence & ~is_occupied[slots])
                .reshape(-1, size)
                .all(axis=1)
            )
            is_occupied[slots.reshape(-1, size)[is_collision_free]] = True
            pilots[buckets[pending[is_collision_free, 0]]] = pilot
            pending = pending[~is_collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    # Constants from the SplitMix64 generator.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)
