"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first one's false positives among all
keys that will ever be queried, the third holds the members that pass the second, and so on until a
filter has no false positives. A key is a member if it passes an odd number of consecutive filters.

The filters are built on the executors and take under 10 bytes per member, regardless of key length
or universe size. Lookups require no join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.hashing import digest, digest_matrix, hash_to_range
from stormledger.storage.scratch import materialize

# One Bloom filter: its hash seeds and bit array.
Level = Broadcast[tuple[range, np.ndarray]]

# Each hash function halves the false positive rate. Fewer would need more levels, each a Spark job.
MIN_HASHES = 8
_MAX_HASHES = 44
_MAX_LEVELS = 200


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_size: int,
    min_hashes: int = MIN_HASHES,
) -> list[Level]:
    """Build the filters that test whether each ``key`` in ``universe`` is in ``members``.

    ``universe`` is scanned once and may contain duplicates. ``universe_size`` is an estimate or
    upper bound of its distinct key count, used only to size the first filter. Null keys are ignored,
    and empty ``members`` yields no filters. Results may be wrong for keys outside the universe.
    """
    included = members = materialize(members.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    excluded_count = universe_size
    levels: list[Level] = []
    while count := included.count():
        if len(levels) == _MAX_LEVELS:
            raise ValueError("a listed key and another one have the same digest")
        # Use enough hash functions that false positives do not outnumber the keys in the filter.
        n_hashes = min(
            max((excluded_count // count).bit_length(), min_hashes), _MAX_HASHES
        )
        base_seed = len(levels) * _MAX_HASHES
        levels.append(
            _build_bloom_filter(included, count, range(base_seed, base_seed + n_hashes))
        )
        false_positives = excluded.filter(
            check_membership(F.array("key"), levels[-1:])[0]
        )
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        included, excluded, excluded_count = (
            materialize(false_positives),
            included,
            count,
        )
    return levels


def check_membership(keys: Column, levels: list[Level]) -> Column:
    """Return a membership flag per key in an array. Keys must be non-null and in the universe."""

    @F.arrow_udf("array<boolean>")
    def probe_cascade(digest_lists: pa.Array) -> pa.Array:
        digests = digest_matrix(digest_lists.flatten())
        is_member = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for level in levels:
            seeds, words = level.value
            for seed in seeds:
                word_indices, bit_masks = _get_bit_positions(
                    digests[candidates], seed, len(words)
                )
                candidates = candidates[words[word_indices] & bit_masks != 0]
            is_member[candidates] ^= True
        offsets = digest_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], is_member)

    return probe_cascade(F.transform(keys, digest))


def _build_bloom_filter(keys: DataFrame, key_count: int, seeds: range) -> Level:
    word_count = math.ceil(key_count * len(seeds) / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(word_count, np.int64)
        for batch in batches:
            digests = digest_matrix(batch["digest"])
            for seed in seeds:
                np.bitwise_or.at(words, *_get_bit_positions(digests, seed, word_count))
        word_indices = np.flatnonzero(words)
        yield pa.record_batch({"place": word_indices, "word": words[word_indices]})

    merged = (
        keys.select(digest(F.col("key")).alias("digest"))
        .mapInArrow(set_bits, "place bigint, word bigint")
        .groupBy("place")
        .agg(F.bit_or("word").alias("word"))
        .toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[merged["place"].to_numpy()] = merged["word"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast((seeds, words))


def _get_bit_positions(
    digests: np.ndarray, seed: int, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's word index and bit mask for one hash function."""
    bit_indices = hash_to_range(digests, seed, word_count * 64)
    return bit_indices >> 6, np.int64(1) << (bit_indices & 63)
