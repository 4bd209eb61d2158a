"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Chunks are processed from longest to shortest. Each goes into the open sequence, of any length, that
it leaves with the least remaining capacity. If none fits, a new sequence is opened at the length
with the lowest cost per usable token. Finally, each sequence is downsized to the cheapest length
that holds its contents (Crainic, Perboli, Rei and Tadei, 2011).

Only sizes are shuffled. Chunks are hash-partitioned into pools of bounded size, each a
representative sample of the size distribution, and the pools are packed in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.frames import repeat_rows
from stormledger.operators.joins import join_skewed
from stormledger.storage.scratch import materialize

_POOL_BITS = 32
_PLACEMENT = ("sequence_id", "sequence_length", "sequence_tokens", "sequence_offset")


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: float = 65_536
) -> dict[int, float]:
    """Estimate the transformer training cost of each sequence length, in token equivalents.

    The cost is a fixed ``overhead`` plus a linear token term and a quadratic attention term. The
    two terms are equal at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    items: DataFrame,
    costs: Mapping[int, float],
    *,
    pool_pieces: int = 20_000,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
) -> DataFrame:
    """Pack all tokens of all items into sequences; ``costs`` maps allowed lengths to their cost.

    An item is split only if it exceeds the maximum length. The result has one row per chunk: the
    id, the item's ``doc_tokens`` and ``copy``, the chunk's ``doc_offset`` and ``n_tokens``, and
    its ``sequence_id``, ``sequence_length``, ``sequence_tokens`` (excluding padding) and
    ``sequence_offset``. It does not depend on the order or partitioning of the input.

    Duplicate rows are packed separately and numbered by ``copy`` from 0. Null or negative sizes are
    treated as 0; such items still get a row but use no capacity. Null ids are allowed. Ties in size
    are broken by id. Empty input returns no rows. Other columns are ignored.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or pool_pieces < 1:
        raise ValueError("lengths, their costs and pool_pieces must be positive")
    costs, max_length = dict(sorted(costs.items())), max(costs)
    size = F.greatest(F.col(size_column).cast("bigint"), F.lit(0))
    sizes_df = items.select(F.col(id_column).alias("id"), size.alias("doc_tokens"))
    counts_df = materialize(sizes_df.groupBy("id", "doc_tokens").count())

    last_offset = F.greatest(F.col("doc_tokens") - 1, F.lit(0))
    chunk_count = F.sum(F.col("count") * (F.floor(last_offset / max_length) + 1))
    num_pools = (counts_df.agg(chunk_count).first()[0] or 0) // pool_pieces + 1
    chunks_df = (
        repeat_rows(counts_df, "count", "copy")
        .withColumn(
            "doc_offset",
            F.explode(F.sequence(F.lit(0), last_offset, F.lit(max_length))),
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("doc_tokens") - F.col("doc_offset"), F.lit(max_length)),
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("id", "doc_tokens", "copy", "doc_offset")
        ]
        pool = pool.sort_by([("n_tokens", "descending"), *tiebreakers])
        sequence_ids, offsets, token_counts = _best_fit(
            pool["n_tokens"].to_pylist(), costs
        )
        base_id = pool["pool"][0].as_py() << _POOL_BITS
        placement_arrays = (
            base_id + sequence_ids,
            _downsize_sequences(token_counts, costs)[sequence_ids],
            token_counts[sequence_ids],
            offsets,
        )
        for name, values in zip(_PLACEMENT, placement_arrays):
            pool = pool.append_column(name, pa.array(values))
        return pool.drop_columns("pool")

    schema = ", ".join(
        [chunks_df.schema.toDDL(), *(f"{name} bigint" for name in _PLACEMENT)]
    )
    return (
        chunks_df.withColumn(
            "pool", F.pmod(F.xxhash64(*chunks_df.columns), F.lit(num_pools))
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .withColumnRenamed("id", id_column)
    )


def fill_sequences(
    placements: DataFrame,
    docs: DataFrame,
    pad_id: int,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Assemble packed sequences from the documents' token ids, one row per ``sequence_id``.

    Each row has the padded ``input_ids`` and, for attention masks, the ``doc_ids`` and ``starts``
    of its chunks. Documents are joined on id and size; if several match, the lexicographically
    smallest token array is used. Empty chunks are dropped, and a missing document raises an error.
    """
    token_ids = F.col(ids_column).cast("array<int>")
    tokens_df = docs.groupBy(
        F.col(id_column).alias("id"),
        F.size(token_ids).cast("bigint").alias("doc_tokens"),
    ).agg(F.min(token_ids).alias("ids"))
    chunks_df = materialize(
        placements.withColumnRenamed(id_column, "id").filter("n_tokens > 0")
    )
    doc_token_ids = F.coalesce(
        "ids", F.raise_error("a packed document is missing or has changed its size")
    )
    chunk_token_ids = F.slice(
        doc_token_ids,
        (F.col("doc_offset") + 1).cast("int"),
        F.col("n_tokens").cast("int"),
    )
    chunk = F.struct("sequence_offset", "id", chunk_token_ids.alias("ids"))
    padding = F.array_repeat(
        F.lit(pad_id), F.expr("int(sequence_length - sequence_tokens)")
    )
    join_keys = ["id", "doc_tokens"]
    return (
        join_skewed(
            chunks_df,
            tokens_df,
            join_keys,
            "left",
            spread_by="sequence_id",
            null_safe=True,
        )
        .groupBy("sequence_id", "sequence_length", "sequence_tokens")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            F.concat(F.flatten("pieces.ids"), padding).alias("input_ids"),
            F.col("pieces.id").alias("doc_ids"),
            F.col("pieces.sequence_offset").alias("starts"),
        )
    )


def _best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset, and each sequence's token count.

    ``sizes`` must be sorted in descending order.
    """
    sequence_ids, offsets, token_counts = [], [], []
    by_capacity: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        index = bisect_left(by_capacity, (size,))
        if index < len(by_capacity):
            capacity, sequence_id = by_capacity.pop(index)
        else:
            capacity = _choose_sequence_length(size, remaining_tokens, costs)
            sequence_id = len(token_counts)
            token_counts.append(0)
        insort(by_capacity, (capacity - size, sequence_id))
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        remaining_tokens -= size
    return np.array(sequence_ids), np.array(offsets), np.array(token_counts)


def _choose_sequence_length(
    size: int, remaining_tokens: int, costs: Mapping[int, float]
) -> int:
    """Return the length that fits ``size`` at the lowest cost per usable token (longest on ties)."""
    candidates = (length for length in costs if length >= size)
    return min(
        candidates,
        key=lambda length: (
            costs[length] / min(length, remaining_tokens or 1),
            -length,
        ),
    )


def _downsize_sequences(
    token_counts: np.ndarray, costs: Mapping[int, float]
) -> np.ndarray:
    """Return the cheapest length that fits each token count (shortest on ties).

    ``costs`` must be ordered by ascending length.
    """
    lengths = np.array(list(costs))
    cost_values = np.array(list(costs.values()))
    return lengths[
        np.where(lengths >= token_counts[:, None], cost_values, np.inf).argmin(axis=1)
    ]
