"""Test the Bradley-Terry quality filter on held-out data. The low-quality texts here are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from stormledger.llm import quality
from stormledger.llm.quality import (
    fit_to_labels,
    fit_to_preferences,
    filter_by_quality,
    score_quality,
)
from stormledger.llm.queries import quality_scores
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.rows import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed: int, noise_fraction: float) -> str:
    words = generate_text(random.Random(seed), 200).split(" ")
    return " ".join(
        word + "###" * (n < noise_fraction * len(words)) for n, word in enumerate(words)
    )


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = rng.normal(size=len(quality.FEATURES)) / 2
    feature_diffs = rng.normal(size=(40_000, len(true_weights)))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = quality._fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_ranks_unseen_texts_and_applies_exact_quantile(spark, any_size):
    docs = make_df(
        spark, DOCS_SCHEMA, [(n, generate_noisy_text(n, n / 100)) for n in range(101)]
    )
    pairs = [(n, n + step) for n in range(0, 60, 2) for step in (20, 40)] + [
        (None, 1),
        (999, 2),
    ]
    ranker = fit_to_preferences(
        docs, make_df(spark, "winner bigint, loser bigint", pairs)
    )
    rows = sorted(score_quality(docs, ranker, quantile=0.3).collect())
    strengths = np.array([row.strength for row in rows])
    assert np.corrcoef(strengths[1::2], np.arange(50))[0, 1] < -0.9
    assert [row.predicted for row in rows] == list(strengths >= np.sort(strengths)[30])


def test_handles_edge_case_rows(spark):
    clean_rows = [(n, generate_noisy_text(n, 0)) for n in range(30)]
    noisy_rows = [(n, generate_noisy_text(n, 1)) for n in range(30, 40)]
    clean_edge_cases = [
        clean_rows[0],
        (None, generate_noisy_text(50, 0)),
        (51, generate_text(random.Random(1), 250_000)),
    ]
    blank_rows = [(60, None), (61, ""), (62, " \n")]
    docs = with_clashing_columns(
        make_df(
            spark, DOCS_SCHEMA, clean_rows + noisy_rows + clean_edge_cases + blank_rows
        )
    )
    labels = [(n, int(n < 30)) for n in range(0, 40, 2)]
    labels += [(1, None), (None, 0), (30, 1), (60, 1), (999, 0)]
    ranker = fit_to_labels(
        docs, with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels))
    )

    scores = score_quality(docs, ranker).collect()
    assert len(scores) == docs.count()
    assert {row[1:] for row in scores if row.doc_id in dict(blank_rows)} == {
        (None, 0.0, 0)
    }
    filtered_docs = filter_by_quality(docs, ranker)
    assert filtered_docs.columns == docs.columns
    assert sorted(str(row.doc_id) for row in filtered_docs.collect()) == sorted(
        str(doc_id) for doc_id, _ in clean_rows + clean_edge_cases
    )


def test_all_texts_tie_and_pass_without_preference_pairs(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "some words"), (2, "###")])
    ranker = fit_to_labels(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert sorted(score_quality(docs, ranker).collect()) == [
        (1, 0, 0.5, 1),
        (2, 0, 0.5, 1),
    ]


def test_handles_empty_input(spark):
    docs = make_df(spark, DOCS_SCHEMA)
    assert score_quality(
        docs, fit_to_labels(docs, make_df(spark, LABELS_SCHEMA))
    ).isEmpty()
    assert not any(
        fit_to_preferences(docs, make_df(spark, "winner bigint, loser bigint")).weights
    )


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
