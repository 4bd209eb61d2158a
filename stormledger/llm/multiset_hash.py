"""Document fingerprints by a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (a non-empty line) is hashed to a vector of ``LANES`` integers. A text's fingerprint
is the sum of these vectors, with each lane taken modulo 2**32. It depends on paragraph counts but
not on their order, and can be updated incrementally by addition and subtraction.

A paragraph contributes 8 zero-centred bits to each lane. That gives 512 bits to distinguish texts,
while the sums for realistic texts never overflow. A fingerprint is therefore also a random
projection of the paragraph counts, which ``estimate_similarity`` uses to estimate the overlap of
two texts. The hash resists accidental collisions, but not adversarial ones.

Only built-in Spark functions are used, and fingerprinting a text needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.columns import let

LANES = 64
MODULUS = 2**32

_LANES_PER_HASH = 8
_HEX_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """Return the text's fingerprint as an array of lanes, all 0 for a null or empty text."""
    paragraphs = F.array_remove(F.split(_null_to_empty(text), "\n"), "")
    seeds = F.sequence(F.lit(1), F.lit(LANES // _LANES_PER_HASH))

    def compute_lanes(texts: Column) -> Column:
        def hash_with_seed(seed: Column) -> Column:
            return let(
                F.transform(texts, lambda paragraph: F.xxhash64(seed, paragraph)),
                _byte_sums,
            )

        return F.flatten(F.transform(seeds, hash_with_seed))

    return let(paragraphs, compute_lanes)


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return F.zip_with(left, right, lambda a, b: _wrap_lane(a + b))


def subtract(left: Column, right: Column) -> Column:
    """Subtract fingerprint ``right`` from ``left``, removing its paragraphs from the multiset."""
    return F.zip_with(left, right, lambda a, b: _wrap_lane(a - b))


def update_fingerprint(
    lanes: Column, text: Column, start: Column, length: Column, replacement: Column
) -> Column:
    """Update the fingerprint ``lanes`` after replacing ``length`` code points with ``replacement``.

    ``start`` is the zero-based code point offset of the edit. Only the affected paragraphs are
    hashed. Null texts are treated as empty, and null or negative numbers as 0.
    """
    text = _null_to_empty(text)
    start, length = (
        F.greatest(value.cast("int"), F.lit(0)) for value in (start, length)
    )
    prefix = F.substring_index(F.left(text, start), "\n", -1)
    suffix = F.substring_index(F.substr(text, start + length + 1), "\n", 1)
    deleted = F.concat(prefix, F.substr(text, start + 1, length), suffix)
    inserted = F.concat(prefix, _null_to_empty(replacement), suffix)
    return add(subtract(lanes, fingerprint(deleted)), fingerprint(inserted))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs two texts share (0 to 1) from their fingerprints.

    This is the Tanimoto coefficient of the lanes: 1 for equal fingerprints, including those of two
    empty texts, and usually under 0.15 for texts with no paragraph in common.
    """

    def accumulate(acc: Column, pair: Column) -> Column:
        a, b = pair[0], pair[1]
        return F.array(acc[0] + a * b, acc[1] + (a - b) * (a - b))

    def compute_tanimoto(acc: Column) -> Column:
        dot_product = F.greatest(acc[0], F.lit(0.0))
        squared_distance = acc[1]
        return F.when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    pairs = F.zip_with(left, right, lambda a, b: F.array(_to_signed(a), _to_signed(b)))
    return F.aggregate(pairs, F.lit([0.0, 0.0]), accumulate, compute_tanimoto)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per lane."""
    hex_lanes = F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0"))
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(text: Column) -> Column:
    """Decode a hex string produced by ``to_hex`` into an array of lanes."""
    hex_lanes = F.regexp_extract_all(text, F.lit("." * _HEX_DIGITS), 0)
    return F.transform(
        hex_lanes, lambda hex_lane: F.conv(hex_lane, 16, 10).cast("bigint")
    )


def fingerprint_documents(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and the hex-encoded ``fingerprint`` of its full, untruncated text.

    Null texts are treated as empty. Duplicate rows are preserved, ids may be null, and empty input
    returns no rows. Other columns are ignored.
    """
    return docs.select(
        id_column, to_hex(fingerprint(F.col(text_column))).alias("fingerprint")
    )


def fingerprint_groups(
    docs: DataFrame, keys: Sequence[str], *, text_column: str = "text"
) -> DataFrame:
    """Compute a combined ``fingerprint`` per group, e.g. to compare two copies of a dataset.

    Partial aggregation allows groups of any size. Null keys form groups, duplicate rows count each
    time, and empty ``keys`` always gives exactly one row. Other columns are ignored.
    """
    group_columns = [F.col(key).alias(f"key_{index}") for index, key in enumerate(keys)]
    # The explode stops Spark from recomputing the fingerprint for every lane.
    lanes_df = docs.select(
        *group_columns,
        F.explode(F.array(fingerprint(F.col(text_column)))).alias("lanes"),
    )
    totals = [
        F.sum(F.col("lanes")[lane].cast("decimal(20, 0)")) for lane in range(LANES)
    ]
    lanes = F.array(
        *((F.zeroifnull(total) % MODULUS).cast("bigint") for total in totals)
    )
    return (
        lanes_df.groupBy(*lanes_df.columns[:-1])
        .agg(to_hex(lanes))
        .toDF(*keys, "fingerprint")
    )


def track_edits(edits: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Fingerprint each ``text``, apply an edit incrementally, and compare with ``other_text``.

    The edit replaces ``edit_length`` code points at zero-based ``edit_start`` with ``edit_text``.
    Returns each row's id, ``n_chars`` of the original text, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the original's similarity (see ``estimate_similarity``) to the
    edited text and the other text: ``near_edited`` and ``near_other``.

    Null texts are treated as empty, and null or negative numbers as 0. Long texts are not
    truncated. Duplicate rows are preserved, ids may be null, and empty input returns no rows.
    Other columns are ignored.
    """
    normalized_df = edits.select(
        F.col(id_column).alias("id"),
        *(
            _null_to_empty(F.col(name)).alias(name)
            for name in ("text", "edit_text", "other_text")
        ),
        F.greatest(F.col("edit_start").cast("int"), F.lit(0)).alias("start"),
        F.greatest(F.col("edit_length").cast("int"), F.lit(0)).alias("length"),
    )
    text, replacement, start, length = map(
        F.col, ("text", "edit_text", "start", "length")
    )
    lanes = F.col("lanes")
    edited_lanes = F.col("edited_lanes")
    edited_text = F.concat(
        F.left(text, start), replacement, F.substr(text, start + length + 1)
    )
    return (
        normalized_df.withColumn("lanes", fingerprint(text))
        .withColumn(
            "edited_lanes", update_fingerprint(lanes, text, start, length, replacement)
        )
        .select(
            F.col("id").alias(id_column),
            F.length(text).cast("bigint").alias("n_chars"),
            F.sha2(edited_text, 256).alias("edited_sha256"),
            to_hex(lanes).alias("fingerprint"),
            to_hex(edited_lanes).alias("edited_fingerprint"),
            estimate_similarity(lanes, edited_lanes).alias("near_edited"),
            estimate_similarity(lanes, fingerprint(F.col("other_text"))).alias(
                "near_other"
            ),
        )
    )


def _byte_sums(hashes: Column) -> Column:
    """Sum the hashes into one lane per byte position, centring each byte as ``2 * byte - 255``."""

    def compute_lane(shift: Column) -> Column:
        def add_byte(acc: Column, hash_value: Column) -> Column:
            return acc + F.call_function("shiftright", hash_value, shift).bitwiseAND(
                255
            )

        total = F.aggregate(hashes, F.lit(0).cast("bigint"), add_byte)
        return _wrap_lane(2 * total - 255 * F.size(hashes).cast("bigint"))

    return F.transform(F.lit(list(range(0, 8 * _LANES_PER_HASH, 8))), compute_lane)


def _wrap_lane(lane: Column) -> Column:
    return lane.bitwiseAND(MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return (_wrap_lane(lane + MODULUS // 2) - MODULUS // 2).cast("double")


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
