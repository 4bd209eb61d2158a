"""Near-duplicate detection with SimHash and deletion-variant signatures.

If 64 bits are split into ``distance // 2 + 1`` segments, two fingerprints within that Hamming
distance have a segment in which at most one bit differs (Zhang, Qin, Wang, Sun and Lu, 2013).
Treating that bit as a wildcard makes the two segments equal. Each distinct fingerprint is therefore
indexed under one signature per bit, candidates are joined on signature, and their exact distance is
verified.

Texts are read once and never shuffled, and duplicate fingerprints are aggregated before any join.
The join for a skewed signature is split into tiles across many tasks. Each task emits a spanning
forest of its verified edges, so a large near-duplicate group is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import configure_arrow_batch_size, iter_text_windows
from stormledger.llm.hashing import XXH64_SEED
from stormledger.operators.components import connected_components
from stormledger.operators.joins import join_skewed, salt_with_partition_id
from stormledger.operators.sizing import repartition_small_input
from stormledger.storage.scratch import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 16_384

_SIGNATURES_PER_GROUP = 250_000
# Sorting a row for a join costs about as much as verifying this many pairs.
_PAIRS_PER_SORTED_ROW = 8
# The golden-ratio multiplier of Fibonacci hashing, which spreads a signature over all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


class _CandidatePairs(NamedTuple):
    """Pairs to verify: ``probes[i]`` is compared with each of ``partners[start[i]:stop[i]]``."""

    probes: np.ndarray
    partners: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @property
    def pairs(self) -> int:
        return int((self.stop - self.start).sum())


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is 1 if it is set in more than half the hashes. A text that is null or has no words
    has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(scalar.as_py() or b"", shingle_words) for scalar in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text.cast("string").cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Each connected
    component is identified by its minimum document id.

    Null and empty texts have fingerprint 0, which is linked like any other. Long texts are not
    truncated. Duplicate rows and duplicate ids are preserved. Rows with a null id are linked
    normally, but ``component_id`` is null only if every id in the component is null. Empty input
    returns no rows. Other columns are ignored.
    """
    members = _materialize_fingerprints(docs, shingle_words, id_column, text_column)
    return _with_representatives(members, max_distance, tile_rows).select(
        F.col("member.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicate_groups``.

    The row with the minimum id is kept (nulls last). Ties are broken by hash.
    """
    members = _materialize_fingerprints(docs, shingle_words, id_column, text_column)
    # Most rows pass through unchanged, so only the keys of duplicates are joined to the documents.
    duplicate_keys = materialize(
        _with_representatives(members, max_distance, tile_rows)
        .groupBy("member", (F.col("member") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
        .select("member", "leads")
    )
    rows = docs.select(F.struct("*").alias("row"), _member_key(id_column, text_column))
    salt = salt_with_partition_id("member")
    deduplicated = join_skewed(
        rows, duplicate_keys, ["member"], "left_anti", spread_by=salt
    )
    tied_representatives = duplicate_keys.filter("leads")
    if not tied_representatives.isEmpty():
        tied_rows = join_skewed(
            rows, tied_representatives, ["member"], "left_semi", spread_by=salt
        )
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("member").agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the near-duplicate groups of distinct fingerprints.

    The connected components are the same as if every pair within ``max_distance`` were linked. For
    each signature, a task compares about ``tile_rows`` by ``tile_rows`` fingerprints at a time.
    """
    if not 0 <= max_distance <= BITS or tile_rows < 1:
        raise ValueError(
            f"max_distance lies between 0 and {BITS}, and tile_rows is positive"
        )
    segments = [
        bits.tolist() for bits in np.array_split(np.arange(BITS), max_distance // 2 + 1)
    ]
    fingerprints = fingerprints.select("fingerprint")
    n_groups = fingerprints.count() * BITS // _SIGNATURES_PER_GROUP + 1
    skewed = materialize(_find_skewed_signatures(fingerprints, segments, tile_rows))
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Each row explodes into dozens, so Spark must not coalesce these partitions.
    partitioned = fingerprints.repartition(n_partitions, "fingerprint")
    zero_side, one_side = (
        _assign_tiles(
            _signatures(partitioned, segments, bit),
            skewed,
            max(n_groups, n_partitions),
            bit,
        )
        for bit in (0, 1)
    )

    def verify_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        return _link_verified_pairs(left, right, max_distance)

    return (
        zero_side.groupBy("group")
        .cogroup(one_side.groupBy("group"))
        .applyInArrow(verify_pairs, "a bigint, b bigint")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    overlap = []
    for window in iter_text_windows(text):
        words = overlap + window.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(XXH64_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
        overlap = words[len(hashes) :]
    if overlap and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(overlap), XXH64_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _member_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies rows by id and text hash, and sorts by id with nulls last."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(text_column).cast("string")).alias("text_hash"),
    ).alias("member")


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(F.col(text_column), shingle_words).alias("fingerprint")
    texts = repartition_small_input(docs.select(id_column, text_column))
    return materialize(texts.select(_member_key(id_column, text_column), fingerprint))


def _with_representatives(
    members: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``leader``, the minimum member key in the row's connected component."""
    distinct = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, tile_rows)
    )
    duplicates = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    mapping = join_skewed(
        duplicates, representatives, ["component"], "inner", spread_by="fingerprint"
    )
    return join_skewed(
        members,
        materialize(mapping.select("fingerprint", "leader")),
        ["fingerprint"],
        "left",
        spread_by=salt_with_partition_id("member"),
    ).withColumn("leader", F.coalesce("leader", "member"))


def _bit_mask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _mask_fingerprint(bits: list[int]) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(_bit_mask(bits)).cast("bigint"))


def _explode_segments(fingerprints: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Explode fingerprints into segments, each with a ``first`` bit, ``last`` bit and ``value``."""
    segment_structs = [
        F.struct(
            F.lit(bits[0]).alias("first"),
            F.lit(bits[-1]).alias("last"),
            _mask_fingerprint(bits).alias("value"),
        )
        for bits in segments
    ]
    return fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))


def _explode_variants(segments: DataFrame) -> DataFrame:
    """Return one row per segment and ``wildcard`` bit, with a ``signature`` of the remaining bits.

    The wildcard position is stored in the six lowest bits. The shift can drop bits from a very long
    segment, which adds false positives but no false negatives.
    """
    remaining_bits = F.expr(
        "shiftrightunsigned(value & ~shiftleft(1L, wildcard), first)"
    )
    return segments.withColumn(
        "wildcard", F.explode(F.sequence("first", "last"))
    ).withColumn(
        "signature",
        F.shiftleft(remaining_bits, 6).bitwiseOR(F.col("wildcard").cast("bigint")),
    )


def _signatures(
    fingerprints: DataFrame, segments: list[list[int]], bit: int
) -> DataFrame:
    """Build one side of the join: the signatures whose wildcarded bit has the value ``bit``.

    A segment's first variant goes to both sides, so identical segments match on that variant only.
    """
    matches_bit = F.getbit("fingerprint", F.col("wildcard")) == bit
    return (
        _explode_variants(_explode_segments(fingerprints, segments))
        .filter(matches_bit | (F.col("wildcard") == F.col("first")))
        .select("signature", F.col("fingerprint").alias("fingerprint"))
    )


def _find_skewed_signatures(
    fingerprints: DataFrame, segments: list[list[int]], tile_rows: int
) -> DataFrame:
    """Find skewed signatures and the number of salt buckets (``strips``) for each join side."""
    skewed_segments = (
        _explode_segments(fingerprints, segments)
        .groupBy("first", "last", "value")
        .count()
        .filter(F.col("count") > tile_rows)
    )
    masked_bit = F.getbit("value", F.col("wildcard"))
    on_both_sides = F.expr("wildcard = first")
    counts = [
        F.sum(F.when(on_both_sides | (masked_bit == bit), F.col("count")))
        for bit in (0, 1)
    ]
    n_salts = F.array(
        *(F.coalesce(F.ceil(count / tile_rows), F.lit(1)) for count in counts)
    )
    return (
        _explode_variants(skewed_segments)
        .groupBy("signature")
        .agg(n_salts.alias("strips"))
    )


def _assign_tiles(
    side: DataFrame, skewed: DataFrame, n_groups: int, bit: int
) -> DataFrame:
    """Add the ``group`` column used as the cogroup key.

    Non-skewed signatures are hashed into ``n_groups`` shared groups. A skewed signature gets one
    group (tile) for each combination of left and right salt bucket.
    """
    shared_group = F.pmod(F.xxhash64("signature"), F.lit(n_groups))
    if skewed.isEmpty():
        return side.withColumn("group", shared_group)
    n_salts = F.col("strips")
    salt = F.pmod(F.xxhash64("fingerprint"), n_salts[bit])
    other_salts = F.sequence(F.lit(0), F.coalesce(n_salts[1 - bit], F.lit(1)) - 1)
    tile = [salt, F.col("other_strip")] if bit == 0 else [F.col("other_strip"), salt]
    group = F.when(n_salts.isNull(), shared_group).otherwise(
        F.xxhash64("signature", *tile)
    )
    return (
        join_skewed(side, skewed, ["signature"], "left", spread_by="fingerprint")
        .withColumn("other_strip", F.explode(other_salts))
        .select("signature", "fingerprint", group.alias("group"))
    )


def _link_verified_pairs(
    left: pa.Table, right: pa.Table, max_distance: int
) -> pa.Table:
    """Merge-join the two sides on signature and connect fingerprints within ``max_distance``."""
    edges = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    for probes, partners, cursor, stop in _choose_cheapest_joins(
        left, right, max_distance
    ):
        # Advance all probes one candidate at a time, so memory does not grow with the pair count.
        while (active := cursor < stop).any():
            if not active.all():
                probes = probes[active]
                cursor = cursor[active]
                stop = stop[active]
            candidates = partners[cursor]
            distances = np.bitwise_count((probes ^ candidates).view(np.uint64))
            matches = np.flatnonzero((distances <= max_distance) & (distances > 0))
            edges.append(np.stack([probes[matches], candidates[matches]]))
            n_buffered += len(matches)
            if n_buffered > _SIGNATURES_PER_GROUP:
                edges = [_spanning_forest(np.hstack(edges))]
                n_buffered = 0
            cursor += 1
    a, b = _spanning_forest(np.hstack(edges))
    return pa.table({"a": a, "b": b})


def _choose_cheapest_joins(
    left: pa.Table, right: pa.Table, max_distance: int
) -> list[_CandidatePairs]:
    """Return the signature join, or one more selective join per band if that yields fewer pairs.

    Bits are assigned round-robin to ``max_distance + 1`` bands, so near duplicates match exactly
    on at least one band. Most fingerprints that share a signature by chance match on none.
    """
    baseline = _find_candidates(left, right, [])
    n_bands = max_distance + 1
    sort_cost = _PAIRS_PER_SORTED_ROW * n_bands * (len(left) + len(right))
    if baseline.pairs <= sort_cost:
        return [baseline]
    banded = [
        _find_candidates(left, right, range(band, BITS, n_bands))
        for band in range(n_bands)
    ]
    return banded if sum(join.pairs for join in banded) < baseline.pairs else [baseline]


def _find_candidates(
    left: pa.Table, right: pa.Table, bits: Sequence[int]
) -> _CandidatePairs:
    """Join on the signature and the given bits. Key collisions only add false positives."""

    def sort_by_key(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = side["fingerprint"].to_numpy()
        keys = side["signature"].to_numpy() * _HASH_MULTIPLIER ^ (
            fingerprints & _bit_mask(bits)
        )
        order = np.argsort(keys)
        return keys[order], fingerprints[order]

    (left_keys, probes), (right_keys, partners) = sort_by_key(left), sort_by_key(right)
    start, stop = (
        np.searchsorted(right_keys, left_keys, side) for side in ("left", "right")
    )
    return _CandidatePairs(probes, partners, start, stop)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[root[non_roots]]])
