"""Count members that are connected through shared groups.

Each input row pairs a ``member`` with a group. One group may contain most members, so the largest
groups are counted without enumerating pairs, and only groups known to be small are self-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.components import connected_components
from stormledger.operators.joins import (
    join_dimension,
    join_lookup,
    salt_with_partition_id,
)
from stormledger.operators.ranking import top_n
from stormledger.operators.sizing import materialize_if_large
from stormledger.storage.scratch import materialize

MAX_SMALL_GROUP_SIZE = 16
# Number of largest groups counted by bitmask, using a table with 2**COUNTED_GROUPS entries.
COUNTED_GROUPS = 16


def count_connected_members(memberships: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return one row per ``member`` that shares a group with another member.

    ``partners`` counts the distinct other members of its groups. ``members`` is the size of its
    connected component, including itself, and ``least_member`` identifies that component.
    """
    shared = materialize(_filter_shared_groups(memberships, group))
    # Linking each group's members to one hub gives the same components as linking all pairs.
    labels = connected_components(shared.select("member", "_hub").toDF("a", "b"))
    component_sizes = labels.groupBy("component").agg(
        F.count("*").alias("members"), F.min("node").alias("least_member")
    )
    components = join_lookup(
        labels, component_sizes, ["component"], "inner", spread_by="node"
    )
    return _count_partners(shared, group).join(
        components.select(F.col("node").alias("member"), "members", "least_member"),
        "member",
    )


def _filter_shared_groups(memberships: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return distinct memberships of multi-member groups, with group size and minimum member."""
    # Most groups have only one member, so filter those out early with a single aggregation.
    shared_groups = (
        memberships.groupBy(*group)
        .agg(F.min("member").alias("_hub"), F.max("member").alias("_last"))
        .filter(F.col("_hub") != F.col("_last"))
        .drop("_last")
    )
    salt = salt_with_partition_id("member")
    shared = join_dimension(memberships, shared_groups, group, "inner", spread_by=salt)
    deduplicated = materialize_if_large(shared.distinct())
    group_sizes = deduplicated.groupBy(*group).agg(F.count("*").alias("_members"))
    return join_lookup(deduplicated, group_sizes, group, "inner", spread_by="member")


def _count_partners(shared: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count each member's partners, enumerating only pairs that share none of the largest groups.

    A member's ``mask`` has one bit set for each of the largest groups that it belongs to.
    """
    is_small_group = F.col("_members") <= MAX_SMALL_GROUP_SIZE
    group_sizes = shared.filter(~is_small_group).select(*group, "_members").distinct()
    largest_groups = top_n(group_sizes, [F.desc("_members"), *group], COUNTED_GROUPS)
    group_bits = largest_groups.select(
        *group, F.expr("shiftleft(1, rank_no - 1)").alias("_bit")
    )
    with_bits = shared.join(F.broadcast(materialize(group_bits)), list(group), "left")
    masks = materialize(
        with_bits.groupBy("member").agg(F.zeroifnull(F.bit_or("_bit")).alias("mask"))
    )
    remaining = with_bits.filter(F.col("_bit").isNull())
    with_masks = join_lookup(
        remaining, masks, ["member"], "inner", spread_by=F.hash(*group)
    )

    small_groups = with_masks.filter(is_small_group).select(*group, "member", "mask")
    large_groups = with_masks.filter(~is_small_group).select(*group, "member", "mask")
    pairs = (
        small_groups.join(_as_partners(small_groups), list(group))
        .filter(_masks_are_disjoint())
        .select("member", "partner")
        .distinct()
    )
    pair_counts = (
        _to_unit_counts(pairs)
        if large_groups.isEmpty()
        else _add_large_group_counts(pairs, large_groups, group)
    )
    counts = _count_overlaps_by_mask(masks).unionByName(pair_counts)
    # Subtract 1 because each member's count includes itself.
    return counts.groupBy("member").agg((F.sum("known") - 1).alias("partners"))


def _count_overlaps_by_mask(masks: DataFrame) -> DataFrame:
    """For each member, count the members with an overlapping bitmask as ``known``."""
    mask_values, member_counts = (
        column.to_numpy() for column in masks.groupBy("mask").count().toArrow()
    )
    # Sum over subsets: each entry ends up counting the members whose mask is a subset of its index.
    subset_counts = np.zeros(2**COUNTED_GROUPS, np.int64)
    subset_counts[mask_values] = member_counts
    for bit in range(COUNTED_GROUPS):
        subset_counts = subset_counts.reshape(-1, 2, 2**bit).cumsum(axis=1).ravel()
    overlap_table = pa.table(
        {
            "mask": mask_values,
            "known": member_counts.sum() - subset_counts[~mask_values],
        }
    )
    overlap_counts = masks.sparkSession.createDataFrame(overlap_table)
    return masks.join(F.broadcast(overlap_counts), "mask").select("member", "known")


def _as_partners(memberships: DataFrame) -> DataFrame:
    return memberships.withColumnsRenamed({"member": "partner", "mask": "partner_mask"})


def _masks_are_disjoint() -> Column:
    return F.col("mask").bitwiseAND(F.col("partner_mask")) == 0


def _add_large_group_counts(
    pairs: DataFrame, large_groups: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return partial ``known`` counts from large groups and small-group pairs, to sum per member.

    Members of exactly the same large groups form an equivalence class (the ``circle`` column). They
    have the same partners in those groups, so partners are enumerated once per class. Each class is
    identified by a 128-bit fingerprint of its groups.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "mask", *group)) for seed in (1, 2)]
    classes = materialize(
        large_groups.groupBy("member").agg(F.concat_ws(":", *hashes).alias("circle"))
    )
    representatives = classes.groupBy("circle").agg(F.min("member").alias("member"))
    class_groups = representatives.join(large_groups, "member").drop("member")
    class_partners = materialize(
        join_lookup(
            _as_partners(large_groups),
            class_groups,
            group,
            "inner",
            spread_by="partner",
        )
        .filter(_masks_are_disjoint())
        .select("circle", "partner")
        .distinct()
    )
    counts_by_class = class_partners.groupBy("circle").agg(F.count("*").alias("known"))
    counts_by_member = join_lookup(
        classes, counts_by_class, ["circle"], "inner", spread_by="member"
    )
    uncounted_pairs = join_lookup(
        pairs, classes, ["member"], "left", spread_by="partner"
    ).join(class_partners, ["circle", "partner"], "left_anti")
    return counts_by_member.select("member", "known").unionByName(
        _to_unit_counts(uncounted_pairs)
    )


def _to_unit_counts(pairs: DataFrame) -> DataFrame:
    return pairs.select("member", F.lit(1).alias("known"))
