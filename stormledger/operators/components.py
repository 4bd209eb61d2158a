"""Connected components of an undirected graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import has_few_rows
from stormledger.storage.scratch import materialize

# Edge count below which the remaining graph is processed in a single task.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given edges between ``a`` and ``b``.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash. This takes a logarithmic number of iterations, even on long chains.
    Each iteration is materialized to truncate lineage.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while not _fits_in_one_task(edges):
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping, probe=edges)
        edges = materialize(_normalize_edges(contracted))
        mappings.append(mapping)

    labels = _label_in_one_task(edges)
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _fits_in_one_task(edges: DataFrame) -> bool:
    return has_few_rows(edges, MAX_LOCAL_EDGES) or edges.isEmpty()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )
        for column in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("component"))
    )


def _relabel(
    pairs: DataFrame, column: str, labels: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Replace nodes in ``column`` of a two-column DataFrame with their component label, if any."""
    (other_column,) = set(pairs.columns) - {column}
    lookup = labels.withColumnsRenamed({"component": "_label", "node": column})
    joined = join_lookup(
        pairs, lookup, [column], "left", spread_by=other_column, probe=probe
    )
    return joined.select(other_column, F.coalesce("_label", column).alias(column))


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_components(batches):
        endpoints = [(batch["a"], batch["b"]) for batch in batches]
        if not endpoints:
            return
        nodes = pa.concat_arrays(
            [chunk for chunks in zip(*endpoints) for chunk in chunks]
        ).dictionary_encode()
        a, b = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
