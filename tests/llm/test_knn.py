"""Test the Voronoi k-NN join against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stormledger.definitions import build_sql_statement
from stormledger.llm.knn import replicate_to_blocks, top_inner_products
from stormledger.llm.queries import nearest_embeddings
from tests.llm.support import with_clashing_columns
from tests.support.plain_sql import assert_matches_sql
from tests.support.rows import make_df

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(
    queries: dict, data: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    neighbors = []
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in data.items()
            if vec_id != query_id or not skip_own_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        neighbors += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return sorted(neighbors)


def clustered(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(30, size=num_rows)] + rng.normal(0, 15, (num_rows, 6))
    ).astype(int)


@pytest.mark.parametrize("kind", ["clustered", "unequal_lengths", "a_third_alike"])
def test_results_match_brute_force(spark, kind):
    matrix = clustered(900)
    if kind == "unequal_lengths":
        matrix *= np.random.default_rng(2).integers(0, 6, (900, 1))
    if kind == "a_third_alike":
        matrix = matrix // 400
        matrix[::3] = matrix[0]
    data = dict(enumerate(matrix.tolist()))
    queries = {vec_id: data[vec_id] for vec_id in range(0, 900, 7)}
    join_inputs = (
        make_df(spark, INTEGER_VECTORS_SCHEMA, vectors.items())
        for vectors in (queries, data)
    )
    result = top_inner_products(*join_inputs, 5, group_rows=6, block_rows=200)
    assert sorted(result.collect()) == brute_force_knn(queries, data, 5)


def test_clustered_data_reduces_replication(spark):
    data = make_df(
        spark, "id bigint, vector array<bigint>", enumerate(clustered(3000).tolist())
    )
    groups, replicas = replicate_to_blocks(
        data.filter("id % 10 = 0"), data, 5, 64, 10, 500
    )
    assert replicas.count() < 0.25 * 3000 * groups.select("group").distinct().count()


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [-0.5, 4.0],
        3: [0.0, 0.0],
        4: [],
        5: [3.0],
        6: [1.0, 2.0, 8.0],
    }
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    rows = [*valid_vectors.items(), (1, [1.0, 2.0]), (2, [7.0, 7.0]), *invalid_rows]
    vectors = with_clashing_columns(make_df(spark, DOUBLE_VECTORS_SCHEMA, rows))
    result = top_inner_products(vectors, vectors, 10, skip_own_id=False)
    assert sorted(result.collect()) == brute_force_knn(
        valid_vectors, valid_vectors, 10, skip_own_id=False
    )


def test_handles_empty_input_and_no_neighbors(spark):
    empty_df = make_df(spark, INTEGER_VECTORS_SCHEMA)
    single_row_df = make_df(spark, INTEGER_VECTORS_SCHEMA, [(1, [])])
    assert top_inner_products(single_row_df, empty_df).isEmpty()
    assert top_inner_products(empty_df, single_row_df).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    assert top_inner_products(single_row_df, single_row_df).isEmpty()


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    data = {vec_id: [2**30, vec_id % 7] for vec_id in range(20)}
    vectors = make_df(spark, INTEGER_VECTORS_SCHEMA, data.items())
    assert sorted(top_inner_products(vectors, vectors, 3).collect()) == brute_force_knn(
        data, data, 3
    )
    overflow_df = make_df(spark, INTEGER_VECTORS_SCHEMA, [(1, [2**32])])
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(overflow_df, overflow_df)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        nearest_embeddings(spark, sample),
        sample,
        build_sql_statement("nearest_embeddings"),
    )
