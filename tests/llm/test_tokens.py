"""Test the encoder, perfect hash and token store, using full-text tokenization as the reference."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormledger.llm import tokens
from stormledger.llm.perfect_hash import get_buckets, find_pilots, get_slots
from stormledger.llm.queries import stored_token_digests
from stormledger.llm.token_files import TokenStoreReader
from stormledger.llm.token_store import (
    look_up_tokens,
    read_stored_keys,
    write_token_store,
)
from tests.llm.support import DOCS_SCHEMA, read_sample_rows, with_clashing_columns
from tests.support.rows import make_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé€語7.'🙂",
    "  ",
    "\n\n",
    "'s",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename: str = tokens.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.CachingEncoder(read_tokenizer_definition())


def encode_texts(encoder, texts) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [ids for batch in batches for ids in batch.to_pylist()]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_encoding(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 100)
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 30)
    texts = [f"word {n} and word {n + 1}" for n in range(50)]
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_definition("word_bpe_49k.json")
    text = "Two  Words\nand MORE"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert encode_texts(tokens.CachingEncoder(tokenizer_json), [text, ""]) == [
        expected,
        [],
    ]


@pytest.mark.parametrize("keys", [1, 2, 3, 4, 5, 6, 17, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    digests = np.random.default_rng(keys).integers(
        2**64, size=(keys, 2), dtype=np.uint64
    )
    slots = get_slots(digests, find_pilots(digests)[get_buckets(digests, keys)], keys)
    assert sorted(slots) == list(range(keys))


def test_store_round_trips_edge_case_rows(spark, ids_of, tmp_path):
    texts = {
        -5: None,
        0: "",
        1: " ",
        2: "é🙂\x00",
        3: "long text " * 500_000,
        2**62: "twice",
    }
    texts |= {10 + n: f"text number {n}" for n in range(200)}
    rows = [*texts.items(), (2**62, "twice"), (None, "no key")]
    store_dir = tmp_path / "a store"
    docs = with_clashing_columns(make_df(spark, DOCS_SCHEMA, rows))
    write_token_store(docs, str(store_dir), end_id=0, keys_per_index_part=40)

    expected, token_stream = {}, []
    for key, text in sorted(texts.items()):
        expected[key] = len(token_stream), [*ids_of(text), 0]
        token_stream += expected[key][1]
    token_stream += [*ids_of("twice"), 0, *ids_of("no key"), 0]
    # Write dummy bytes to simulate an orphan file left by a lost executor.
    (store_dir / "ids" / "000000-999999.ids").write_bytes(b"\xff" * 10)
    reader = TokenStoreReader(store_dir.as_uri())
    shard_bytes = b"".join(
        (store_dir / name).read_bytes() for name in reader.shard_names()
    )
    assert shard_bytes == np.array(token_stream, "<u2").tobytes()

    lookup_keys = make_df(
        spark, "doc_id bigint", [(key,) for key in [*texts, 1, None, *range(500, 900)]]
    )
    result = look_up_tokens(lookup_keys, str(store_dir)).toArrow().to_pylist()
    assert len(result) == len(expected)
    assert {row["doc_id"]: (row["start"], row["ids"]) for row in result} == expected
    assert all(reader.get(key).tolist() == ids for key, (_, ids) in expected.items())
    assert all(reader.get(key) is None for key in range(500, 900))


def test_supports_string_keys_and_wide_token_ids(spark, ids_of, tmp_path):
    docs = make_df(spark, "url string, body string", [("b/é", "second"), ("", "first")])
    write_token_store(
        docs, str(tmp_path), end_id=70_000, key_column="url", text_column="body"
    )
    assert TokenStoreReader(str(tmp_path)).get("b/é").tolist() == [
        *ids_of("second"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            docs, str(tmp_path), end_id=0, key_column="url", text_column="body"
        )


def test_handles_empty_store(spark, tmp_path):
    write_token_store(make_df(spark, DOCS_SCHEMA), str(tmp_path), end_id=0)
    assert look_up_tokens(
        read_stored_keys(spark, str(tmp_path)), str(tmp_path)
    ).isEmpty()
    assert TokenStoreReader(str(tmp_path)).get(1) is None


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, "one"),
            *[(2, "a hot row")] * 300,
            (3, None),
            (None, "no key"),
            (None, "no key"),
        ],
        [(None, "no key at all")],
    ],
)
def test_store_round_trips_null_and_duplicate_keys(spark, ids_of, tmp_path, rows):
    make_df(spark, DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected, start = [], 0
    for key, text in rows:
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        stored_token_digests(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )


def test_sample_matches_reference_digests(spark, sample, ids_of):
    expected, start = [], 0
    for doc in sorted(
        read_sample_rows(sample, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_digests(spark, sample).collect()) == expected
