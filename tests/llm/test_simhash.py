"""Test SimHash fingerprints and groups against bit-counting and all-pairs reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from stormledger.llm.queries import simhash_components
from stormledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.brute_force import find_connected_components
from tests.support.rows import make_df

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width, 0) + 1) if words else []
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def compute_component_ids(nodes, edges) -> dict:
    components = find_connected_components(edges)
    return {node: min(components.get(node, [node])) for node in nodes}


def compute_reference_groups(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = compute_component_ids(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 99), (1, 99), (3, 99), (4, 99), (4, 12), (7, 99)]
)
def test_connected_components_match_brute_force(spark, distance, tile_rows):
    rng, fingerprints = random.Random(distance), {0, UINT64_MASK}

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for i in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_bits(base, distance), flip_bits(base, distance + 1)}
        fingerprints |= {base ^ UINT64_MASK, base ^ UINT64_MASK ^ (1 << i % 64)}
    fingerprints |= {flip_bits(12345, rng.randint(1, 5)) for _ in range(80)}
    signed = [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]
    pairs = combinations(signed, 2)
    reference_edges = [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(signed)), distance, tile_rows
    )
    assert compute_component_ids(signed, edges.collect()) == compute_component_ids(
        signed, reference_edges
    )


@pytest.mark.parametrize("distance", [2, 4, 5])
def test_components_match_brute_force_with_segment_collisions(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(600):
        base = rng.getrandbits(31) << 32
        for num_bits in (0, distance, distance + 1):
            fingerprints.add(
                base ^ sum(1 << bit for bit in rng.sample(range(32, 63), num_bits))
            )
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), distance
    )
    assert compute_component_ids(
        fingerprints, edges.collect()
    ) == compute_component_ids(fingerprints, reference_edges)


def test_clique_does_not_produce_quadratic_edge_count(spark):
    clique = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(clique))
    ).collect()
    assert set(compute_component_ids(clique, edges).values()) == {3}
    assert len(edges) < 64 * len(clique)


def test_fingerprint_matches_reference_for_very_long_text(spark):
    texts = [
        "a" * 1_100_000 + " b " + "c" * 1_100_000 + suffix
        for suffix in ("", " d", " d e f")
    ]
    result = (
        make_df(spark, "text string", zip(texts))
        .select(simhash(F.col("text")))
        .collect()
    )
    assert [row[0] & UINT64_MASK for row in result] == list(
        map(plain_fingerprint, texts)
    )


def test_handles_edge_case_texts_and_skewed_group(spark, at_scale):
    rng = random.Random(0)
    base_text = generate_text(rng, 600)
    edge_cases = [
        None,
        "",
        " \t\x0b\n",
        "one",
        "One two",
        "ÀB c d",
        "àb C  d",
        "a\xa0b c d e",
        "x " * 50,
    ]
    near_duplicates = [f"{base_text} {n}" for n in range(30)]
    unrelated_texts = [generate_text(rng, 40) for _ in range(50)]
    texts = dict(
        enumerate(
            [*edge_cases, *near_duplicates, *[base_text] * 60, *unrelated_texts], -3
        )
    )
    result = near_duplicate_groups(
        with_clashing_columns(make_df(spark, DOCS_SCHEMA, texts.items()))
    )
    assert sorted(result.collect()) == compute_reference_groups(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    rows = [
        (5, a),
        (2, a.upper()),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (9, None), (8, "")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, a.upper()), (7, b), (7, c), (None, d), (8, "")]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, DOCS_SCHEMA)).isEmpty()


def test_sample_matches_reference_groups(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample, "documents")
    }
    assert sorted(
        simhash_components(spark, sample).collect()
    ) == compute_reference_groups(texts)
