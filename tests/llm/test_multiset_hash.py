"""Test the multiset hash against a Python vector-sum reference and check its algebraic properties."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stormledger.llm import multiset_hash as hashing
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns
from tests.support.rows import make_df

EDITS_SCHEMA = f"{DOCS_SCHEMA}, edit_start int, edit_length int, edit_text string, other_text string"


def compute_reference_fingerprint(text: str | None) -> str:
    seeds = [xxhash.xxh64_intdigest(i.to_bytes(4, "little"), 42) for i in range(1, 9)]
    lanes = np.zeros(hashing.LANES, np.int64)
    for paragraph, count in Counter(
        filter(None, (text or "").encode().split(b"\n"))
    ).items():
        hashes = np.array(
            [xxhash.xxh64_intdigest(paragraph, seed) for seed in seeds], "<u8"
        )
        lanes += count * (2 * hashes.view(np.uint8).astype(np.int64) - 255)
    return lanes.astype(">u4").tobytes().hex()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb é", "b é\n\na\n", "a\na\nb é", "a b é", None, "", "line\n" * 65_536]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x")]
    result = hashing.fingerprint_documents(
        with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    ).collect()
    assert result == [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = [row.fingerprint for row in result]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        0,
        8,
    ]


def test_stored_fingerprints_support_incremental_insert_and_delete(spark):
    stored = hashing.from_hex(F.lit(compute_reference_fingerprint("a\nb\nb")))
    b, c = (hashing.fingerprint(F.lit(text)) for text in "bc")
    updated = hashing.to_hex(hashing.add(hashing.subtract(stored, b), c))
    assert spark.range(1).select(updated).first()[0] == compute_reference_fingerprint(
        "c\nb\na"
    )


def test_tracked_edit_matches_fingerprint_of_edited_text(spark, capsys):
    rng = random.Random(0)

    def make_text() -> str | None:
        chars = rng.choices("ab🙂\n", k=rng.randint(0, 12))
        return "".join(chars) or rng.choice(["", None])

    span_values = [None, -1, *range(14)]
    rows = [
        (n, make_text(), *rng.choices(span_values, k=2), make_text(), make_text())
        for n in range(300)
    ]
    result = hashing.track_edits(
        with_clashing_columns(make_df(spark, EDITS_SCHEMA, rows)).repartition(2)
    )
    for row, (_, original, start, length, replacement, _) in zip(
        sorted(result.collect()), rows, strict=True
    ):
        original = original or ""
        start = max(start or 0, 0)
        length = max(length or 0, 0)
        edited = original[:start] + (replacement or "") + original[start + length :]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        assert row[1:5] == (
            len(original),
            digest,
            compute_reference_fingerprint(original),
            compute_reference_fingerprint(edited),
        )
        assert (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
        assert 0 <= row.near_other <= 1
    result.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("shared", [0, 20, 36])
def test_similarity_approximates_paragraph_jaccard_index(spark, shared):
    def make_text(pair_id: int, start: int) -> str:
        return "\n".join(f"paragraph {pair_id} {n}" for n in range(start, start + 40))

    texts = [(make_text(n, 0), make_text(n, 40 - shared)) for n in range(40)]
    pairs = make_df(spark, "a string, b string", texts)
    similarity = hashing.estimate_similarity(
        hashing.fingerprint(F.col("a")), hashing.fingerprint(F.col("b"))
    )
    assert pairs.agg(F.avg(similarity)).first()[0] == pytest.approx(
        shared / (80 - shared), abs=0.05
    )


def test_group_fingerprint_is_sum_of_document_fingerprints(spark):
    rows = [("x", "a"), ("x", "a"), ("x", "b"), (None, None)]
    docs = make_df(spark, "lanes string, text string", rows)
    assert dict(hashing.fingerprint_groups(docs, ["lanes"]).collect()) == {
        "x": compute_reference_fingerprint("b\na\na"),
        None: compute_reference_fingerprint(""),
    }


def test_handles_empty_input(spark):
    assert hashing.track_edits(make_df(spark, EDITS_SCHEMA)).isEmpty()
    assert hashing.fingerprint_groups(make_df(spark, DOCS_SCHEMA), []).first()[
        0
    ] == compute_reference_fingerprint("")
