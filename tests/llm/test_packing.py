"""Test best-fit packing with a worked example, a reference implementation and a token round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stormledger.llm.packing import fill_sequences, pack_best_fit, training_costs
from stormledger.llm.queries import SEQUENCE_COSTS, packed_sequences
from stormledger.llm.tokens import broadcast_tokenizer, token_ids
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.rows import make_df

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint"


def validate_and_summarize_sequences(rows, costs) -> list[tuple[int, list[int]]]:
    """Assert that chunks are contiguous, then return each sequence's length and chunk sizes."""
    sequences = defaultdict(list)
    placed_tokens = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_offset, row.n_tokens)):
        assert row.sequence_offset == sum(
            chunk.n_tokens for chunk in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for row in sorted(rows, key=lambda row: row.doc_offset):
        assert row.doc_offset == placed_tokens[row.doc_id, row.copy, row.doc_tokens]
        placed_tokens[row.doc_id, row.copy, row.doc_tokens] += row.n_tokens
    assert all(num_placed == size for (_, _, size), num_placed in placed_tokens.items())
    for chunks in sequences.values():
        num_tokens = sum(chunk.n_tokens for chunk in chunks)
        cheapest_length = min(
            (length for length in sorted(costs) if length >= num_tokens), key=costs.get
        )
        assert {(row.sequence_tokens, row.sequence_length) for row in chunks} == {
            (num_tokens, cheapest_length)
        }
    return sorted(
        (chunks[0].sequence_length, [row.n_tokens for row in chunks])
        for chunks in sequences.values()
    )


def test_packing_matches_worked_example(spark):
    """Length 10 is cheapest per token, 13 needs length 20, 3 fits best with 7, and the last 4 uses length 5."""
    costs = {5: 6, 10: 10, 20: 24}
    rows = pack_best_fit(
        make_df(spark, ITEMS_SCHEMA, enumerate([13, 7, 7, 6, 4, 4, 3])), costs
    ).collect()
    assert validate_and_summarize_sequences(rows, costs) == [
        (5, [4]),
        (10, [6, 4]),
        (10, [7, 3]),
        (20, [13, 7]),
    ]


def test_packing_matches_best_fit_decreasing(spark):
    sizes = random.Random(0).choices(range(1, 101), k=400)
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= 100
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    rows = pack_best_fit(
        make_df(spark, ITEMS_SCHEMA, enumerate(sizes)), {100: 1}
    ).collect()
    assert validate_and_summarize_sequences(rows, {100: 1}) == sorted(
        (100, bin_items) for bin_items in bins
    )


def test_handles_edge_case_rows_and_hot_key_across_pools(spark):
    costs = training_costs([16, 32, 64], overhead=4, attention_parity=256)
    rows = [
        (1, None),
        (2, -3),
        (3, 0),
        (4, 64),
        (5, 65),
        (6, 10_000),
        (None, 9),
        (None, 9),
        (4, 5),
    ]
    rows += [(7, 20)] * 300 + [(n, n % 50) for n in range(10, 600)]
    items = with_clashing_columns(make_df(spark, ITEMS_SCHEMA, rows))
    packed = pack_best_fit(items, costs, pool_pieces=100).collect()
    validate_and_summarize_sequences(packed, costs)
    first_chunk_counts = Counter(
        (row.doc_id, row.doc_tokens) for row in packed if row.doc_offset == 0
    )
    assert first_chunk_counts == Counter(
        (doc_id, max(size or 0, 0)) for doc_id, size in rows
    )
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) < 150
    assert set(
        pack_best_fit(items.repartition(3), costs, pool_pieces=100).collect()
    ) == set(packed)


def test_handles_empty_input(spark):
    assert pack_best_fit(make_df(spark, ITEMS_SCHEMA), {8: 1}).isEmpty()


def test_filled_sequences_preserve_document_tokens(spark):
    texts = [
        None,
        *(
            generate_text(random.Random(num_words), num_words)
            for num_words in (1, 3, 3, 8, 70)
        ),
    ]
    ids = token_ids(F.col("text"), broadcast_tokenizer(spark))
    docs = make_df(spark, DOCS_SCHEMA, [*enumerate(texts), (5, texts[5])]).withColumn(
        "ids", ids
    )
    placements = pack_best_fit(
        docs.withColumn("n_tokens", F.size("ids")), {16: 16, 64: 64}
    )
    sequences_by_id = {
        row.sequence_id: row for row in fill_sequences(placements, docs, -1).collect()
    }
    tokens_by_doc = {row.doc_id: row.ids for row in docs.collect()}
    for chunk in placements.filter("n_tokens > 0").collect():
        sequence = sequences_by_id[chunk.sequence_id]
        packed_ids = sequence.input_ids[chunk.sequence_offset :][: chunk.n_tokens]
        assert (
            packed_ids
            == tokens_by_doc[chunk.doc_id][chunk.doc_offset :][: chunk.n_tokens]
        )
        assert (chunk.doc_id, chunk.sequence_offset) in zip(
            sequence.doc_ids, sequence.starts
        )
        assert (
            sequence.input_ids.count(-1)
            == chunk.sequence_length - chunk.sequence_tokens
        )


def test_sample_padding_is_below_one_percent(spark, sample):
    rows = packed_sequences(spark, sample).collect()
    docs = read_sample_rows(sample, "documents")
    assert {row.doc_id for row in rows} == {doc["doc_id"] for doc in docs}
    lengths = [
        length for length, _ in validate_and_summarize_sequences(rows, SEQUENCE_COSTS)
    ]
    assert len(set(lengths)) > 2
    assert sum(row.n_tokens for row in rows) > 0.99 * sum(lengths)
