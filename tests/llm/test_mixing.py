"""Test source mix targets against a reference allocation, and the pivotal rounding guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from stormledger.llm.mixing import apply_mix, plan_mix
from stormledger.llm.queries import source_mix
from tests.llm.support import DOCS_SCHEMA, read_sample_rows, with_clashing_columns
from tests.support.rows import make_df

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def compute_reference_targets(sizes: dict, share: float, max_copies: int) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([3, 1, 2]))), {}
    while weights:
        size_per_weight = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if size_per_weight * weights[source] > max_copies * sizes[source]
        ]
        if not capped:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: max_copies * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def assert_plan_matches_targets(plan, docs) -> None:
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in docs
    }
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(word_counts.items())
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes, 1.5, 2).items():
        rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        assert all(row.source_size == sizes[source] for row in rows)
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate)
            for row in rows
            if row.size
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_deep_rounding_tree_meets_targets_and_is_deterministic(spark, at_scale):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "é", "", "tiny", None], [40, 20, 20, 10, 1, 9], k=1500
    )
    rows = [(n, "w\t" * rng.randint(0, 9), source) for n, source in enumerate(sources)]
    rows += [(-1, None, "silent"), (-2, "a\xa0b " * 300, "Z")]
    docs = make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows)
    settings = {"share": 1.5, "max_copies": 2, "fan_in": 8}
    plan = plan_mix(docs, [3, 1, 2], **settings).collect()
    assert_plan_matches_targets(plan, rows)
    assert set(plan_mix(docs.repartition(3), [3, 1, 2], **settings).collect()) == set(
        plan
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    sizes, num_sources = (1, 2, 5, 20, 60), 3000
    rows = [(size, "w " * size, f"s{n}") for n in range(num_sources) for size in sizes]
    plan = plan_mix(
        make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows), [1], share=0.3, fan_in=3
    )
    for _, sampling_rate in plan.groupBy("size").avg("copies").collect():
        assert sampling_rate == pytest.approx(0.3, abs=0.03)


def test_handles_edge_case_rows_with_named_weights(spark):
    long_text = "word " * 400_000
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (2, long_text, None)]
    excluded_rows = [(3, None, "x"), (4, "", "x"), (5, "unweighted", "y")]
    docs = with_clashing_columns(
        make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows + excluded_rows)
    )
    mixed = apply_mix(docs, plan_mix(docs, {"x": 1, None: 2}, share=10, max_copies=3))
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(rows * 3)


def test_rows_with_null_or_duplicate_ids_are_rounded_individually(spark, any_size):
    rows = [(None, "w " * (1 + n % 7) + str(n), "x") for n in range(300)]
    rows += [(0, "the same row", "x")] * 300 + [
        (n, "w " * (n % 9), "x") for n in range(1, 301)
    ]
    docs = with_clashing_columns(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    plan = plan_mix(docs, [1], share=0.5, fan_in=32)
    plan_rows = plan.collect()
    mixed = Counter(row[:3] for row in apply_mix(docs, plan).collect())

    def count_by_id_and_size(doc_rows) -> Counter:
        return Counter((doc_id, len(text.split())) for doc_id, text, _ in doc_rows)

    assert Counter((row.doc_id, row.size) for row in plan_rows) == count_by_id_and_size(
        rows
    )
    assert abs(sum(row.taken for row in plan_rows) - plan_rows[0].target) <= 8
    assert mixed <= Counter(rows) and 120 <= mixed[0, "the same row", "x"] <= 180
    sampled_counts = Counter((row.doc_id, row.size) for row in plan_rows if row.copies)
    assert count_by_id_and_size(mixed.elements()) == sampled_counts
    assert (
        Counter(row[:3] for row in apply_mix(docs.repartition(3), plan).collect())
        == mixed
    )


def test_handles_empty_input(spark):
    docs = make_df(spark, DOCS_WITH_SOURCE_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, [1])).isEmpty()


def test_sample_matches_reference_targets(spark, sample):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_sample_rows(sample, "documents")
    ]
    assert_plan_matches_targets(source_mix(spark, sample).collect(), docs)
