"""A minimal perfect hash that maps n keys one-to-one onto the slots 0 to n - 1.

Uses hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into small
buckets, and each bucket stores a pilot: a hash seed that maps all its keys to free slots.
A singleton bucket encodes its slot directly as a negative pilot. Storage is 16 bits per key.
"""

from __future__ import annotations

import numpy as np

from stormledger.llm.hashing import hash_to_range

PILOT = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_BUCKET_SEED = 0
_MAX_PILOT = 1 << 16


def bucket_count(keys: int) -> int:
    """Return the number of buckets, one pilot each, for the given number of keys."""
    return -(-keys // _KEYS_PER_BUCKET)


def get_buckets(digests: np.ndarray, keys: int) -> np.ndarray:
    """Return the bucket index of each digest."""
    return hash_to_range(digests, _BUCKET_SEED, bucket_count(keys))


def get_slots(digests: np.ndarray, pilots: np.ndarray, keys: int) -> np.ndarray:
    """Return each digest's slot, given its bucket's pilot. Unknown keys map to arbitrary slots."""
    return np.where(pilots < 0, ~pilots, hash_to_range(digests, pilots, keys))


def find_pilots(digests: np.ndarray) -> np.ndarray:
    """Find pilots for distinct digests, placing the largest buckets first while most slots are free."""
    num_keys = len(digests)
    buckets = get_buckets(digests, num_keys)
    sorted_indices = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)[buckets[sorted_indices]]
    pilots = np.zeros(bucket_count(num_keys), PILOT)
    is_free = np.ones(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        key_indices = sorted_indices[bucket_sizes == size].reshape(-1, size)
        pilots[buckets[key_indices[:, 0]]] = _place_buckets(
            digests[key_indices], is_free
        )
    pilots[buckets[sorted_indices[bucket_sizes == 1]]] = ~np.flatnonzero(is_free)
    return pilots


def _place_buckets(buckets: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Find collision-free pilots for equal-sized buckets, updating ``is_free`` in place."""
    pilots = np.zeros(len(buckets), PILOT)
    pending = np.arange(len(buckets))
    for pilot in range(1, _MAX_PILOT):
        if not len(pending):
            return pilots
        candidate_slots = hash_to_range(
            buckets[pending].reshape(-1, 2), pilot, len(is_free)
        )
        is_first_occurrence = np.zeros(len(candidate_slots), bool)
        is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
        can_place = (
            (is_first_occurrence & is_free[candidate_slots])
            .reshape(len(pending), -1)
            .all(axis=1)
        )
        is_free[candidate_slots.reshape(len(pending), -1)[can_place]] = False
        pilots[pending[can_place]] = pilot
        pending = pending[~can_place]
    raise ValueError(
        "no pilot parts the keys of a bucket; two of them must have the same digest"
    )
