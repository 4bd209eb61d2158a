"""Hash functions shared by Spark and NumPy, and deterministic pseudorandom numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The seed of Spark's xxhash64.
XXH64_SEED = 42

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def digest(key: Column) -> Column:
    """Return a 128-bit hash of the key cast to string, as a struct of ``high`` and ``low``."""
    text = key.cast("string")
    return F.struct(F.xxhash64(text).alias("high"), F.xxhash64(text, text).alias("low"))


def compute_digest(key: int | str) -> np.ndarray:
    """Compute ``digest`` for a single key without Spark, as a one-row matrix."""
    key_bytes = str(key).encode()
    high = xxhash.xxh64_intdigest(key_bytes, XXH64_SEED)
    return np.array([[high, xxhash.xxh64_intdigest(key_bytes, high)]], np.uint64)


def digest_matrix(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of digests to a uint64 matrix of shape ``(n, 2)``."""
    return np.column_stack([field.to_numpy() for field in digests.flatten()]).view(
        np.uint64
    )


def hash_to_range(
    digests: np.ndarray, seed: int | np.ndarray, n_buckets: int
) -> np.ndarray:
    """Hash each digest into ``[0, n_buckets)``. Each seed gives an independent hash function."""
    salt = np.atleast_1d(seed).astype(np.uint64) * np.uint64(_INCREMENT)
    mixed = _mix_bits(digests[:, 0] + _mix_bits(digests[:, 1] + salt))
    return (mixed % np.uint64(n_buckets)).astype(np.int64)


def uniform(*inputs: Column) -> Column:
    """Return a pseudorandom number in ``[0, 1)`` that depends only on the inputs."""
    return F.shiftrightunsigned(F.xxhash64(*inputs), 11) / float(2**53)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
