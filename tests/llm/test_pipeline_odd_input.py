"""Test each stage on dirty input that upstream stages would normally clean. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import generate_text, with_clashing_columns
from tests.support.rows import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOC_IDS = range(30)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("labelled")
    labels = [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(40)] + [
        (None, 1),
        (0, None),
        (0, 1),
    ]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_case_columns_and_texts(spark, labelled, name):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 90), "en", "web") for doc_id in CLEAN_DOC_IDS]
    rows += [
        (doc_id, f"BUY!! {doc_id}!! " * 40, "en", None) for doc_id in range(30, 40)
    ]
    rows += [
        (40, "w" * 3_000_000, None, None),
        (41, "", "", None),
        (None, None, None, None),
    ] * 2
    # Deliberately corrupted: these bytes are not valid UTF-8.
    invalid_utf8 = F.concat(F.lit("one two "), F.unhex(F.lit("fffec3")).cast("string"))
    edge_case_columns = {
        "meta.data": F.create_map(F.lit("key"), F.array(F.lit(1))),
        "odd `name`, spaced": F.lit(b"\x00"),
        "LEADS": F.lit(float("nan")),
        "n_tokens": F.lit("many"),
    }
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (42, "", "en", None)])
    docs = docs.withColumn(
        "text", F.when(F.col("doc_id") == 42, invalid_utf8).otherwise(F.col("text"))
    )
    docs = with_clashing_columns(docs).withColumns(edge_case_columns)

    result = STAGES[name](spark, docs, labelled)
    output_hashes = result.select(
        "doc_id", F.xxhash64(F.struct("*").cast("string"))
    ).collect()
    assert {row.doc_id for row in output_hashes} >= set(CLEAN_DOC_IDS)
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        input_hashes = docs.select(
            "doc_id", F.xxhash64(F.struct("*").cast("string"))
        ).collect()
        assert set(output_hashes) <= set(input_hashes)


@pytest.mark.parametrize(
    ("name", "rows_left"), list(zip(STAGES, [0, 0, 1, 0, 3], strict=True))
)
def test_handles_all_null_rows(spark, labelled, name, rows_left):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(None, None, None, None)] * 3)
    assert len(STAGES[name](spark, docs, labelled).collect()) == rows_left
