"""Test the pipeline stages in order on the sample data, with synthetic rows injected."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from stormledger.llm.queries import read_table
from stormledger.storage.scratch import materialize
from tests.llm.support import read_sample_rows
from tests.support.rows import make_df


def test_every_stage_takes_effect(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    clean_docs = [
        doc
        for doc in read_sample_rows(sample, "documents")
        if labels.get(doc["doc_id"]) == 1
    ]
    original_text = max(clean_docs, key=lambda doc: len(doc["text"]))["text"]
    docs = read_table(spark, sample, "documents")
    schema = docs.schema.toDDL()
    columns = docs.columns
    injected_texts = {
        "quality_classifier": [None, "BUY!! NOW!! " * 100],
        "language_id": ["12 34 56."],
        "simhash_near_dedup": [original_text, f"{original_text} end"],
    }

    id_counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        injected_rows = [
            (*row, None, None, None)
            for row in enumerate(injected_texts.get(name, []), 10**9)
        ]
        docs = materialize(
            stage(spark, docs.union(make_df(spark, schema, injected_rows)), sample)
        )
        doc_starts = (
            docs.filter("doc_offset = 0") if name == "best_fit_packing" else docs
        )
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in doc_starts.select("doc_id").collect()
        )
        assert max(id_counts_by_stage[name]) < 10**9

    quality_filtered, language_filtered, deduplicated, mixed, packed = (
        id_counts_by_stage.values()
    )
    assert (
        quality_filtered >= language_filtered > deduplicated
        and deduplicated.keys() >= mixed.keys()
    )
    assert sum(doc["doc_id"] in language_filtered for doc in clean_docs) >= 0.99 * len(
        clean_docs
    )
    assert sum(labels.get(doc_id) == 0 for doc_id in quality_filtered) <= 2
    assert set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_handles_empty_corpus(spark, sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}").empty_table(), tmp_path / table
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
