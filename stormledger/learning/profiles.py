"""Clustering of municipalities into regions with similar outage profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import label_at
from stormledger.functions.numbers import finite
from stormledger.model.access import open_model
from stormledger.operators.joins import join_lookup
from stormledger.operators.ranking import rank_all
from stormledger.reports.common import (
    STAGE_MINUTES,
    get_occurrences_with_municipality,
    total_min,
    with_municipality_name,
)
from stormledger.storage.scratch import materialize

# Maximum number of cause features. No group is dropped; beyond this limit, rare ones share features.
CAUSE_FEATURES = 32
# Pseudo-count of occurrences used to shrink each municipality's metrics toward the state average,
# so that small municipalities do not become outliers through sampling noise.
SHRINKAGE_OCCURRENCES = 20
# Weight of each feature group. Including location keeps regions geographically compact.
FEATURE_GROUP_WEIGHTS = {
    "causes": 1.0,
    "seasons": 1.0,
    "service_time": 1.0,
    "location": 0.7,
}

_QUARTERS = {f"quarter{quarter}": quarter for quarter in (1, 2, 3, 4)}


def municipality_outage_profiles(
    spark: SparkSession, folder: str, *, regions: int = 6, seed: int = 0
) -> DataFrame:
    """Return each municipality with its assigned region and outage profile, for regional planning."""
    model = open_model(spark, folder)
    occurrences_df = get_occurrences_with_municipality(
        model, "cause_group", *STAGE_MINUTES
    )
    return with_municipality_name(
        cluster_municipalities(occurrences_df, model.places, regions, seed), model
    )


def cluster_municipalities(
    occurrences_df: DataFrame, coordinates_df: DataFrame, regions: int, seed: int
) -> DataFrame:
    """Cluster municipalities by cause mix, seasonality, service time and location using k-means.

    Regions are numbered by descending occurrence count. ``typical_service_min`` is the geometric
    mean of the positive service times. ``leading_cause_group`` is the municipality's most frequent
    non-empty cause group, with ties broken alphabetically.
    """
    agg_df = materialize(_aggregate_occurrences(occurrences_df))
    top_causes_df = _get_top_causes(agg_df)
    cause_features_df = materialize(_build_cause_features(agg_df))
    agg_df = join_lookup(
        agg_df, cause_features_df, ["cause"], "left", spread_by="municipality_code"
    )
    cause_indices = {
        f"cause{i}": i for i in range(min(cause_features_df.count(), CAUSE_FEATURES))
    }
    agg_exprs = [
        *_count_events_by("cause_feature", cause_indices),
        *_count_events_by("quarter", _QUARTERS),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("events", "timed", "logs")
        ),
    ]
    state_totals = agg_df.agg(*agg_exprs).first()
    # Sort for reproducibility, because k-means samples its initial centroids by row position.
    profiles_df = materialize(
        agg_df.groupBy("municipality_code")
        .agg(*agg_exprs)
        .join(top_causes_df, "municipality_code", "left")
        .join(coordinates_df, "municipality_code", "left")
        .sortWithinPartitions("municipality_code")
    )

    def apply_shrinkage(sum_col: str, count_col: str) -> Column:
        prior = (
            SHRINKAGE_OCCURRENCES * state_totals[sum_col] / state_totals[count_col]
            if state_totals[count_col]
            else 0.0
        )
        return (F.col(sum_col) + prior) / (F.col(count_col) + SHRINKAGE_OCCURRENCES)

    feature_groups = {
        "causes": [apply_shrinkage(name, "events") for name in cause_indices],
        "seasons": [apply_shrinkage(name, "events") for name in _QUARTERS],
        "service_time": [apply_shrinkage("logs", "timed")],
        "location": [F.col("latitude"), F.col("longitude")],
    }
    return _cluster(_with_features(profiles_df, feature_groups), regions, seed).select(
        "municipality_code",
        "region_no",
        F.col("events").alias("occurrences"),
        "leading_cause_group",
        _argmax_label(_QUARTERS).alias("peak_quarter"),
        F.exp(F.try_divide("logs", "timed")).alias("typical_service_min"),
    )


def _aggregate_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Count all and timed events, and sum log service times, by municipality, cause and quarter."""
    cause = F.upper("cause_group").alias("cause")
    quarter = F.quarter("started_at").alias("quarter")
    log_minutes = finite(F.ln(total_min()))
    return occurrences_df.groupBy("municipality_code", cause, quarter).agg(
        F.count("*").alias("events"),
        F.count(log_minutes).alias("timed"),
        F.sum(log_minutes).alias("logs"),
    )


def _count_known_causes(agg_df: DataFrame, *keys: str) -> DataFrame:
    known_causes_df = agg_df.filter(F.col("cause") != "")
    return known_causes_df.groupBy(*keys, "cause").agg(F.sum("events").alias("events"))


def _get_top_causes(agg_df: DataFrame) -> DataFrame:
    top_cause = F.min_by("cause", F.struct(-F.col("events"), "cause")).alias(
        "leading_cause_group"
    )
    return (
        _count_known_causes(agg_df, "municipality_code")
        .groupBy("municipality_code")
        .agg(top_cause)
    )


def _build_cause_features(agg_df: DataFrame) -> DataFrame:
    """Assign cause groups to features round-robin by frequency, so the largest do not collide."""
    ranked_df = rank_all(_count_known_causes(agg_df), [], [F.desc("events"), "cause"])
    return ranked_df.select(
        "cause", ((F.col("rank_no") - 1) % CAUSE_FEATURES).alias("cause_feature")
    )


def _count_events_by(
    col_name: str, values_by_alias: Mapping[str, str | int]
) -> list[Column]:
    """Return one event count aggregate per value of the column, aliased to that value's key."""
    return [
        F.sum(F.when(F.col(col_name) == value, F.col("events")).otherwise(0)).alias(
            alias
        )
        for alias, value in values_by_alias.items()
    ]


def _with_features(
    profiles_df: DataFrame, feature_groups: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add a mean-centered ``features`` vector, scaling each group's overall stddev to its weight."""
    feature_exprs = [
        (group, expr) for group, exprs in feature_groups.items() for expr in exprs
    ]
    means, variances = profiles_df.agg(
        F.array(*(F.zeroifnull(F.avg(expr)) for _, expr in feature_exprs)),
        F.array(*(F.zeroifnull(F.var_pop(expr)) for _, expr in feature_exprs)),
    ).first()
    group_variances = dict.fromkeys(feature_groups, 0.0)
    for (group, _), variance in zip(feature_exprs, variances):
        group_variances[group] += variance

    scaled_features = {}
    for (group, expr), mean in zip(feature_exprs, means):
        stddev = group_variances[group] ** 0.5
        scale = FEATURE_GROUP_WEIGHTS[group] / stddev if stddev > 1e-9 else 0.0
        scaled_features[f"feature{len(scaled_features)}"] = (
            F.zeroifnull(expr - mean) * scale
        )
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    return assembler.transform(profiles_df.withColumns(scaled_features))


def _cluster(features_df: DataFrame, regions: int, seed: int) -> DataFrame:
    # Spark's k-means fails if it has fewer distinct points than clusters.
    regions = min(regions, features_df.select("features").distinct().count())
    if regions < 2:
        return features_df.withColumn("region_no", F.lit(1))
    clustered_df = (
        KMeans(k=regions, seed=seed, tol=1e-2).fit(features_df).transform(features_df)
    )
    event_counts_df = clustered_df.groupBy("prediction").agg(
        F.sum("events").alias("events")
    )
    ranked_clusters = event_counts_df.orderBy(F.desc("events"), "prediction").take(
        regions
    )
    cluster_ids = F.lit([row.prediction for row in ranked_clusters])
    region_no = F.array_position(cluster_ids, F.col("prediction")).cast("int")
    return clustered_df.withColumn("region_no", region_no)


def _argmax_label(labels_by_col: Mapping[str, str | int]) -> Column:
    """Return the label of the column with the highest count, or null if all counts are zero."""
    counts = F.array(*labels_by_col)
    return label_at(
        F.array_position(counts, F.nullifzero(F.array_max(counts))),
        labels_by_col.values(),
    )
