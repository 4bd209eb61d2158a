"""Test language identification against naive Bayes over unhashed n-grams and on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stormledger.llm import language
from stormledger.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from stormledger.llm.queries import predicted_languages, read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.rows import make_df

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def ngrams(text: str) -> Counter:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


def test_probabilities_match_naive_bayes(spark):
    training_texts = {"x": ["Abba, baa!", "ab"], "y": ["Cab 12 çaç"]}
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    model = train_language_model(
        make_df(spark, LABELLED_DOCS_SCHEMA, rows), smoothing=1.0
    )
    counts_by_lang = {
        lang: sum(map(ngrams, texts), Counter())
        for lang, texts in training_texts.items()
    }
    vocabulary = counts_by_lang["x"] + counts_by_lang["y"]

    test_texts = ["ab", "ÇA c", "b-a", "zzz"]
    for row in identify_languages(
        make_df(spark, DOCS_SCHEMA, enumerate(test_texts)), model
    ).collect():
        known_ngrams = [
            ngram
            for ngram in ngrams(test_texts[row.doc_id]).elements()
            if ngram in vocabulary
        ]
        joint_scores = {
            lang: len(training_texts[lang])
            * math.prod(
                (counts[ngram] + 1) / (counts.total() + len(vocabulary))
                for ngram in known_ngrams
            )
            for lang, counts in counts_by_lang.items()
        }
        num_unseen = ngrams(test_texts[row.doc_id]).total() - len(known_ngrams)
        unknown_lang_score = (
            language.FOREIGN_ODDS
            * language.UNSEEN_FACTOR**num_unseen
            / 2 ** (18 * len(known_ngrams))
        )
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        total = sum(joint_scores.values()) + len(rows) * unknown_lang_score
        assert row.score == pytest.approx(max(joint_scores.values()) / total, rel=1e-4)


def test_drops_unknown_scripts_but_keeps_documents_that_quote_them(spark, sample):
    docs = read_table(spark, sample, "documents")
    model = train_language_model(docs)
    rng = random.Random(2)
    # Synthetic data: random words in three scripts that do not appear in the sample.
    scripts = ("абвгдежзиклмно", "αβγδεζηθικλμ", "山川日月火水木金土")
    foreign_texts = [
        generate_text(rng, num_words, alphabet)
        for alphabet in scripts
        for num_words in (3, 50, 5000)
    ]
    longest_text = max(
        (doc["text"] or "" for doc in read_sample_rows(sample, "documents")), key=len
    )
    test_docs = make_df(
        spark,
        DOCS_SCHEMA,
        enumerate([f"{longest_text} {foreign_texts[1]}", *foreign_texts]),
    )

    mixed_script_row, *unknown_script_rows = sorted(
        identify_languages(test_docs, model).collect()
    )
    assert mixed_script_row.score > 0.99
    assert all(
        row.score < 0.01 and row.lang_pred in model.languages
        for row in unknown_script_rows
    )
    assert [row.doc_id for row in filter_by_language(test_docs, model).collect()] == [0]


def test_counts_each_ngram_once_in_long_text():
    texts = ["ab", generate_text(random.Random(0), 40_000), "c"]
    totals = np.zeros(len(texts), int)
    for row_indices, _, counts in language._iter_ngram_counts(
        pa.array(texts), language._build_folding_table(), 3, 18
    ):
        np.add.at(totals, row_indices, counts)
    assert totals.tolist() == [ngrams(text).total() for text in texts]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    latin = generate_text(rng, 100)
    greek = generate_text(rng, 100, "αβγδεζηθ")
    mostly_greek = f"{latin} " * 100 + f"{greek} " * 2000
    rows = [
        (1, latin, "la"),
        (1, latin, "la"),
        (2, greek, "el"),
        (None, greek.upper(), None),
    ]
    rows += [
        (3, mostly_greek, None),
        (4, None, "xx"),
        (5, "", "xx"),
        (6, "12 + 3 🙂", "la"),
    ]
    docs = with_clashing_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows))
    model = train_language_model(docs)
    assert model.languages == ("el", "la")

    predictions = Counter(map(tuple, identify_languages(docs, model).collect()))
    assert predictions == Counter(
        [(1, "la", 1.0)] * 2
        + [(doc_id, "el", 1.0) for doc_id in (2, None, 3)]
        + [(doc_id, "und", 0.0) for doc_id in (4, 5, 6)]
    )
    assert filter_by_language(docs, model).count() == 5
    filtered_docs = filter_by_language(docs, model, ["la"])
    assert filtered_docs.collect() == docs.filter("doc_id = 1").collect()


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = make_df(spark, LABELLED_DOCS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    model = train_language_model(docs)
    assert sorted(identify_languages(docs, model).collect()) == [
        (1, "a", 0.5),
        (2, "a", 0.5),
    ]
    assert filter_by_language(docs, model).isEmpty()


def test_handles_empty_training_set(spark):
    empty_df = make_df(spark, LABELLED_DOCS_SCHEMA)
    model = train_language_model(empty_df)
    assert filter_by_language(empty_df, model).isEmpty()
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a"), (2, "7")])
    assert sorted(identify_languages(docs, model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert filter_by_language(docs, model).collect() == [(1, "a")]


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample, "documents")
    }
    rows = predicted_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
