"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. The integer part
is always taken. The fractional parts are rounded pairwise: expected word mass moves between two
documents, randomly and without bias, until one is rounded up or down. The other carries the residual
mass forward. This runs as a tree reduction: each node passes one undecided document to its parent.

Every document therefore has the correct expected number of copies, while each source misses its
target by less than one document. A node has about ``fan_in`` candidates regardless of source size.
Only built-in Spark functions are used, and hash-based randomness keeps reruns and retries identical.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.hashing import uniform
from stormledger.operators.frames import repeat_rows, union_all
from stormledger.operators.joins import (
    join_null_safe,
    join_skewed,
    salt_with_partition_id,
)
from stormledger.operators.ranking import rank_all
from stormledger.operators.sequences import with_preceding_sum
from stormledger.operators.sizing import repartition_small_input
from stormledger.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_KEYS = ["id", "source"]
_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
    fan_in: int = 256,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's copy count so that word counts per source follow the weights.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a list assigned cyclically
    to the sources in code point order, nulls last. The budget is ``share`` times the total word
    count. Targets are capped at ``max_copies`` times the source size, and the excess is
    redistributed by weight.

    Returns each row's id, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    the number of ``copies``, the words ``taken`` and ``repeat_no``.

    Null texts and texts without words have size 0 and no copies. Long texts are counted in full and
    never split. Null is a valid source and id. Each row is a separate document; ``repeat_no`` is a
    zero-based index among rows with the same id, source and size. Empty input returns no rows.
    Other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, share]
    ):
        raise ValueError(
            "there must be weights, and neither they nor the share may be negative"
        )
    if max_copies < 1 or fan_in < 2:
        raise ValueError("max_copies must be at least 1 and fan_in at least 2")
    texts_df = docs.select(
        *_key_columns(id_column, source_column), F.col(text_column).alias("text")
    )
    sizes_df = repartition_small_input(texts_df).select(*_KEYS, _size(F.col("text")))
    counts_df = materialize(sizes_df.groupBy(*sizes_df.columns).count())
    sources_df = counts_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.ceil(F.sum("count") / fan_in).alias("leaves"),
    )
    sources_df = _with_targets(
        materialize(_with_weights(sources_df, weights)), share, max_copies
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    expanded_df = repeat_rows(counts_df, "count", "repeat_no")
    expanded_df = expanded_df.withColumn("doc", F.struct("id", "size", "repeat_no"))
    rates_df = join_skewed(
        expanded_df, sources_df, ["source"], "inner", spread_by="doc", null_safe=True
    )
    rates_df = rates_df.withColumn("rate", rate)
    max_leaves = sources_df.agg(F.max("leaves")).first()[0] or 1
    rounded_up_df = _sample_extra_copies(rates_df, max_leaves, fan_in, seed).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor("rate") + F.zeroifnull("extra")).cast("int")
    return join_null_safe(rates_df, rounded_up_df, ["doc", "source"], "left").select(
        F.col("id").alias(id_column),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "repeat_no",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row, with all its columns, according to the full output of ``plan_mix``.

    Rows with the same id, source and size are matched to their copy counts in hash order.
    """
    plan = materialize(
        plan.select(*_key_columns(id_column, "source"), "size", "repeat_no", "copies")
    )
    selected_keys_df = materialize(
        plan.groupBy(*_KEYS)
        .agg(F.max("copies").alias("copies"), (F.count("*") > 1).alias("is_shared"))
        .filter(F.col("copies") > 0)
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), *_key_columns(id_column, source_column)
    )

    def join_on_keys(keys_df: DataFrame, how: str) -> DataFrame:
        salt = salt_with_partition_id("id")
        return join_skewed(
            keyed_df, keys_df, _KEYS, how, spread_by=salt, null_safe=True
        )

    matched_dfs = [join_on_keys(selected_keys_df.filter("NOT is_shared"), "inner")]
    duplicate_keys_df = selected_keys_df.filter("is_shared")
    if not duplicate_keys_df.isEmpty():
        numbered_df = _with_repeat_no(
            join_on_keys(duplicate_keys_df, "left_semi"), text_column
        )
        matched_dfs.append(
            join_null_safe(numbered_df, plan, [*_KEYS, "size", "repeat_no"])
        )
    return (
        union_all(df.select("row", "copies") for df in matched_dfs)
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("row.*")
    )


def _with_repeat_no(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``size`` and ``repeat_no``, using the partition id as a tiebreaker for exact duplicates."""
    tiebreakers = {
        "row_hash": F.xxhash64(F.col("row").cast("string")),
        "split": F.spark_partition_id(),
    }
    sized_df = df.select("*", _size(F.col("row")[text_column])).withColumns(tiebreakers)
    return with_preceding_sum(
        sized_df, [*_KEYS, "size"], list(tiebreakers), F.lit(1), "repeat_no"
    )


def _size(text: Column) -> Column:
    word_count = F.regexp_count(text.cast("string"), F.lit(_WORD))
    return F.zeroifnull(word_count).cast("bigint").alias("size")


def _key_columns(id_column: str, source_column: str) -> list[Column]:
    return [
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
    ]


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
        for name, value in weights.items():
            weight = weight.when(F.col("source") == name, float(value))
        return sources_df.withColumn("weight", weight.otherwise(0.0))
    weight = F.lit([float(w) for w in weights])[(F.col("rank_no") - 1) % len(weights)]
    ranked_df = rank_all(sources_df, [], [F.asc_nulls_last("source")])
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_targets(sources_df: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def _sample_extra_copies(
    rates_df: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return ``source`` and ``doc`` for the documents whose fractional copy is rounded up."""
    fraction = F.col("rate") - F.floor("rate")
    candidates_df = rates_df.filter(fraction > 0).select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "doc"), F.col("leaves")).alias("node"),
        F.struct("size", "doc", (fraction * F.col("size")).alias("mass")).alias(
            "entrant"
        ),
    )
    selected_dfs = []
    while True:
        # Pair documents of similar size, largest first, to keep the residual mass small.
        sorted_candidates = F.sort_array(F.collect_list("entrant"), asc=False)
        outcome = _pivotal_sample(
            F.col("entrants"), [F.lit(seed), F.lit(len(selected_dfs)), F.col("source")]
        )
        level_df = materialize(
            candidates_df.groupBy("source", "node")
            .agg(sorted_candidates.alias("entrants"))
            .select("source", "node", outcome.alias("outcome"))
        )
        selected_dfs.append(
            level_df.select("source", F.explode("outcome.winners").alias("doc"))
        )
        candidates_df = level_df.select(
            "source",
            F.floor(F.col("node") / fan_in).alias("node"),
            F.col("outcome.undecided").alias("entrant"),
        )
        if num_nodes == 1:
            break
        num_nodes = math.ceil(num_nodes / fan_in)

    final_draw = uniform(F.lit(seed), F.lit(len(selected_dfs)), F.col("source"))
    selected_roots_df = candidates_df.filter(
        final_draw * F.col("entrant.size") < F.col("entrant.mass")
    )
    return union_all([*selected_dfs, selected_roots_df.select("source", "entrant.doc")])


def _pivotal_sample(candidates: Column, seeds: list[Column]) -> Column:
    """Round candidates pairwise, returning the selected ``winners`` and one ``undecided`` candidate.

    A candidate's ``mass`` is its expected number of extra words, between 0 and its ``size``.
    """

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state["undecided"]
        total_mass = pivot["mass"] + candidate["mass"]
        # The mass the pivot could gain or lose. These odds leave its expected mass unchanged.
        gain = F.least(pivot["size"], total_mass) - pivot["mass"]
        loss = F.least(candidate["size"], total_mass) - candidate["mass"]
        pivot_gains = uniform(*seeds, candidate["doc"]) * (gain + loss) < loss

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            recipient_selected = _sampling_state(
                donor.withField("mass", total_mass - recipient["size"]),
                F.array_append(state["winners"], recipient["doc"]),
            )
            donor_rejected = _sampling_state(
                recipient.withField("mass", total_mass), state["winners"]
            )
            return F.when(
                total_mass >= recipient["size"], recipient_selected
            ).otherwise(donor_rejected)

        return F.when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    empty_selection = F.slice(candidates["doc"], 1, 0)
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        _sampling_state(candidates[0], empty_selection),
        round_pair,
    )


def _sampling_state(undecided: Column, selected: Column) -> Column:
    return F.struct(undecided.alias("undecided"), selected.alias("winners"))
