"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Vectors are mapped onto a unit sphere, where a higher inner product means a shorter distance.
2. Queries and data are assigned to the cell of their nearest pivot. Neighbouring cells are merged
   and oversized ones are split to form query groups and data blocks of bounded size.
3. Per-cell statistics give an upper bound on the distance to a query's k-th neighbour. This gives
   each group the range of distances from each pivot that can contain one of its neighbours.
4. Only data within those bounds is replicated to the group, which scores it block by block.

The pivots affect how much data is replicated, never the result. Unclustered vectors cannot be
pruned, in which case every group reads every block.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stormledger.operators.frames import create_literal_df
from stormledger.operators.ranking import top_n_per_group
from stormledger.storage.scratch import materialize

SAMPLE_ROWS_PER_PIVOT = 8

_PIVOT_ROUNDS = 4
_MIN_GROUPS = 4
_TARGETS_PER_SALT = 16
_MAX_MATRIX_CELLS = 1 << 21
# Well above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-6


class _CellLayout(NamedTuple):
    """Cells laid out contiguously and split into buckets (``stretches``) of ``width`` rows."""

    starts: np.ndarray
    counts: np.ndarray
    width: int

    @property
    def stretches(self) -> int:
        return math.ceil(self.counts.sum() / self.width)

    def stretch_of_row(self) -> Column:
        offset = F.pmod(F.xxhash64("id"), _lookup_by_cell(self.counts))
        return F.floor((_lookup_by_cell(self.starts) + offset) / self.width)

    def stretches_of_cell(self) -> Column:
        last_bucket = (self.starts + self.counts - 1) // self.width
        return F.sequence(
            _lookup_by_cell(self.starts // self.width), _lookup_by_cell(last_bucket)
        )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    group_rows: int = 8192,
    block_rows: int = 16384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, data id and ``score``.

    Ranks start at 1 and ties go to the smaller id. A query with fewer candidates gets all of them.
    ``skip_own_id`` excludes the data row with the query's id. Integer vectors give exact integer
    scores and are rejected if those could overflow 64 bits; other vectors give doubles.

    The pivots are fitted to a sample of at most ``SAMPLE_ROWS_PER_PIVOT * max_pivots`` rows. A task
    holds about ``group_rows`` queries and ``block_rows`` data vectors at a time.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. If either input is empty, so is the result. Other columns are ignored.
    """
    if min(k, max_pivots, group_rows, block_rows) < 1:
        raise ValueError("k, max_pivots, group_rows and block_rows must be positive")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, data)
    ]
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    queries, data = (
        _filter_valid_vectors(df, id_column, vector_column, dtype)
        for df in (queries, data)
    )
    query_id_type, id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, data)
    )
    schema = f"query_id {query_id_type}, id {id_type}, score {dtype}"

    def score_block(group: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_in_block(group, block, k, skip_own_id)

    sides = replicate_to_blocks(
        queries, data, k + skip_own_id, max_pivots, group_rows, block_rows
    )
    if sides is None:
        scored_df = create_literal_df(data.sparkSession, schema)
    else:
        groups, blocks = (df.groupBy("group", "block") for df in sides)
        scored_df = groups.cogroup(blocks).applyInArrow(score_block, schema)
    return top_n_per_group(scored_df, ["query_id"], [F.desc("score"), "id"], k).select(
        "query_id",
        F.col("rank_no").alias("rank"),
        F.col("id").alias(id_column),
        "score",
    )


def replicate_to_blocks(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int,
    group_rows: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame] | None:
    """Return the query and data rows (``id``, ``vector``) for each ``group`` and ``block``.

    Each query is co-located with all its top-``k`` candidates. Returns None if an input is empty.
    """
    (n_queries, query_dim, query_norm), (n_data, dim, data_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not n_queries or not n_data:
        return None
    if isinstance(data.schema["vector"].dataType.elementType, IntegralType):
        if query_norm * data_norm * (1 + _TOLERANCE) >= 2**63:
            raise ValueError(
                "the integer scores could exceed 64 bits; scale the vectors down"
            )
    dim = max(dim, query_dim)
    n_pivots = min(max_pivots, math.isqrt(n_data))
    sample = (
        data.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS_PER_PIVOT * n_pivots).toArrow()
    )
    pivots = _fit_pivots(
        _augment_data(_to_matrix(sample["vector"], dim), data_norm), n_pivots
    )
    pivots_bc = data.sparkSession.sparkContext.broadcast(pivots)

    queries = _assign_cells(queries, pivots_bc, None)
    data = _assign_cells(data, pivots_bc, data_norm)
    groups = _build_cell_layout(
        queries, len(pivots), min(group_rows, math.ceil(n_queries / _MIN_GROUPS))
    )
    blocks = _build_cell_layout(data, len(pivots), block_rows)
    queries = queries.select(groups.stretch_of_row().alias("group"), "id", "vector")
    bounds = materialize(
        _compute_distance_bounds(
            queries, pivots_bc, *_summarize_cells(data, len(pivots), k)
        ).withColumn("block", F.explode(blocks.stretches_of_cell()))
    )
    data = data.withColumn("block", blocks.stretch_of_row())
    candidates = _salted_join(
        data, bounds, ["cell", "block"], "group", groups.stretches
    ).filter(F.col("distance").between(F.col("inner"), F.col("outer")))
    group_blocks = bounds.select("group", "block").toDF("group", "block").distinct()
    replicated_queries = _salted_join(
        queries, group_blocks, ["group"], "block", blocks.stretches
    )
    columns = ["group", "block", "id", "vector"]
    return replicated_queries.select(columns), candidates.select(columns)


def _salted_join(
    df: DataFrame,
    targets: DataFrame,
    keys: list[str],
    target_column: str,
    n_targets: int,
) -> DataFrame:
    """Join rows to their targets with a salt that bounds the fan-out per join key."""
    max_salt = F.lit((n_targets - 1) // _TARGETS_PER_SALT).cast("bigint")
    replicated_df = df.withColumn("lane", F.explode(F.sequence(F.lit(0), max_salt)))
    salted_targets = targets.withColumn(
        "lane", F.floor(F.col(target_column) / _TARGETS_PER_SALT)
    )
    return replicated_df.join(salted_targets, [*keys, "lane"])


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    vector = F.col(vector_column).cast(f"array<{dtype}>")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.select(F.col(id_column).alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & is_finite
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return tuple(
        df.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(sq_norm))).first()
    )


def _assign_cells(
    df: DataFrame, pivots: Broadcast[np.ndarray], norm: float | None
) -> DataFrame:
    """Materialize one row per id with ``cell`` and ``distance``. ``norm`` is None for queries."""

    @F.arrow_udf("cell bigint, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots.value.shape[1] - 1)
        points = (
            _augment_queries(matrix) if norm is None else _augment_data(matrix, norm)
        )
        return pa.StructArray.from_arrays(
            _find_nearest_pivots(points, pivots.value), ["cell", "distance"]
        )

    deduplicated_df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    assigned_df = deduplicated_df.withColumn("place", find_nearest_pivot("vector"))
    return materialize(assigned_df.select("id", "vector", "place.*"))


def _build_cell_layout(df: DataFrame, n_cells: int, bucket_rows: int) -> _CellLayout:
    counts = np.zeros(n_cells, np.int64)
    for cell, count in df.groupBy("cell").count().collect():
        counts[cell] = count
    return _CellLayout(np.cumsum(counts) - counts, counts, bucket_rows)


def _lookup_by_cell(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("cell").cast("int")]


def _summarize_cells(
    data: DataFrame, n_cells: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's ``k`` smallest distances to its pivot and its radius (the largest)."""
    knn_dists = np.full((n_cells, k), np.inf)
    radii = np.full(n_cells, -np.inf)
    distances = data.select("cell", "distance")
    for cell, distance, rank in top_n_per_group(
        distances, ["cell"], ["distance"], k
    ).collect():
        knn_dists[cell, rank - 1] = distance
    for cell, radius in distances.groupBy("cell").max("distance").collect():
        radii[cell] = radius
    return knn_dists, radii


def _compute_distance_bounds(
    queries: DataFrame,
    pivots: Broadcast[np.ndarray],
    knn_dists: np.ndarray,
    radii: np.ndarray,
) -> DataFrame:
    """Return ``inner`` and ``outer`` pivot distance bounds per ``group`` and candidate ``cell``."""
    k = knn_dists.shape[1]

    def compute_group_bounds(group: pa.Table) -> pa.Table:
        centroids = pivots.value
        points = _augment_queries(_to_matrix(group["vector"], centroids.shape[1] - 1))
        inner = np.full(len(centroids), np.inf)
        outer = np.full(len(centroids), -np.inf)
        for rows in _row_ranges(len(points), knn_dists.size):
            dists = _pairwise_distances(points[rows], centroids)
            upper_bounds = (dists[:, :, None] + knn_dists).reshape(len(dists), -1)
            # No two points on the unit sphere are more than 2 apart.
            radius = (
                np.minimum(np.partition(upper_bounds, k - 1)[:, k - 1 : k], 2)
                + _TOLERANCE
            )
            # A cell lies beyond the hyperplane bisecting its pivot and the query's nearest pivot.
            pivot_dists = _pairwise_distances(
                centroids[dists.argmin(axis=1)], centroids
            )
            sq_diff = dists**2 - dists.min(axis=1, keepdims=True) ** 2
            in_range = (sq_diff <= 2 * pivot_dists * radius + _TOLERANCE) & (
                dists - radius <= radii
            )
            inner = np.minimum(
                inner, np.where(in_range, dists - radius, np.inf).min(axis=0)
            )
            outer = np.maximum(
                outer, np.where(in_range, dists + radius, -np.inf).max(axis=0)
            )
        cells = np.flatnonzero(inner <= outer)
        bounds = {"cell": cells, "inner": inner[cells], "outer": outer[cells]}
        return pa.table({"group": pa.repeat(group["group"][0], len(cells)), **bounds})

    schema = "group bigint, cell bigint, inner double, outer double"
    return queries.groupBy("group").applyInArrow(compute_group_bounds, schema)


def _top_k_in_block(
    group: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` in a block: filter on approximate scores, rescore exactly."""
    block = block.sort_by("id")
    lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (group, block)
    )
    dim = max(length or 0 for length in lengths)
    queries = _to_matrix(group["vector"], dim)
    data = _to_matrix(block["vector"], dim)
    candidates = _limit_duplicate_vectors(data, k + skip_own_id)
    ids = block["id"].take(candidates)
    data = data[candidates]
    self_idx = np.full(len(queries), -1)
    if skip_own_id:
        self_idx = (
            pc.index_in(group["id"], ids.combine_chunks()).fill_null(-1).to_numpy()
        )

    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, data.dtype))]
    float_data = data.astype(float)
    tol = _TOLERANCE * np.linalg.norm(float_data, axis=1).max(initial=0)
    top_n = min(k + skip_own_id, len(data))
    for rows in _row_ranges(len(queries) if top_n else 0, len(data)):
        float_queries = queries[rows].astype(float)
        approx = float_queries @ float_data.T
        cutoff = np.partition(approx, -top_n)[:, -top_n] - tol * np.linalg.norm(
            float_queries, axis=1
        )
        for i, mask in enumerate(approx >= cutoff[:, None], rows.start):
            data_idx = np.flatnonzero(mask)
            data_idx = data_idx[data_idx != self_idx[i]]
            scores = (data[data_idx] * queries[i]).sum(axis=1)
            top_idx = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_idx), i), data_idx[top_idx], scores[top_idx])
            )
    query_idx, data_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": group["id"].take(query_idx),
            "id": ids.take(data_idx),
            "score": scores,
        }
    )


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return indices of the first ``max_copies`` rows per vector. Later copies lose every tie."""
    labels = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(labels, kind="stable")
    duplicate_rank = np.arange(len(order)) - np.searchsorted(
        labels[order], labels[order]
    )
    return np.sort(order[duplicate_rank < max_copies])


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit distinct k-means centroids and return them in greedy nearest-neighbour order."""
    pivots = np.unique(sample[:n_pivots], axis=0)
    for _ in range(_PIVOT_ROUNDS):
        cells = _find_nearest_pivots(sample, pivots)[0]
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    pivot_dists = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        pivot_dists[:, order[-1]] = np.inf
        order.append(pivot_dists[order[-1]].argmin())
    return pivots[order]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _augment_data(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide all vectors by ``max_norm`` and append a component that gives each unit norm."""
    scaled = vectors / (max_norm or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each query, which preserves its ranking, and append a zero component."""
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return np.column_stack(
        [vectors / np.where(norms > 0, norms, 1), np.zeros(len(vectors))]
    )


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.zeros(len(points), np.int64)
    min_dists = np.zeros(len(points))
    for rows in _row_ranges(len(points), len(pivots)):
        dists = _pairwise_distances(points[rows], pivots)
        cells[rows], min_dists[rows] = dists.argmin(axis=1), dists.min(axis=1)
    return cells, min_dists


def _pairwise_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    sq_dists = (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(sq_dists, 0))


def _row_ranges(n_rows: int, n_cols: int) -> list[slice]:
    """Split rows into slices of at most ``_MAX_MATRIX_CELLS`` elements, but at least one row."""
    step = max(_MAX_MATRIX_CELLS // max(n_cols, 1), 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]
