"""Cause group prediction for calls that were closed without being classified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.causes import call_cause_group
from stormledger.functions.columns import sum_columns
from stormledger.model.access import open_model
from stormledger.operators.frames import with_columns_no_pushdown
from stormledger.operators.joins import join_lookup, salt_with_partition_id
from stormledger.storage.scratch import materialize

# Placeholder cause group that the utility assigns to unclassified calls.
UNCLASSIFIED = "SEM TRIAGEM"

# Feature sets used to match similar calls, ordered from most to least specific.
SIMILARITY_FEATURE_SETS = (("work_class", "prep_class", "channel"), ("work_class",))
# Minimum sample size. A majority vote over fewer calls is too noisy.
MIN_VOTES = 100


def predict_missing_cause_group(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a cause group for every unclassified call, training on the classified ones.

    The last complete year is held out from training and returned in full, so accuracy can be
    measured against its ``known_group``.
    """
    model = open_model(spark, folder)
    holdout_year = model.study.last_complete_year
    parsed_df = with_columns_no_pushdown(
        model.staged_calls, group=F.upper(call_cause_group("cause_text"))
    )
    calls_df = parsed_df.withColumn(
        "known_group", F.nullif("group", F.lit(UNCLASSIFIED))
    )
    inference_df = calls_df.filter(
        (F.col("file_year") == holdout_year) | F.col("known_group").isNull()
    )
    return predict_groups(
        calls_df.filter(F.col("file_year") < holdout_year), inference_df
    ).select(
        "file_year", "occurrence_no", "started_at", "known_group", "predicted_group"
    )


def predict_groups(train_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Add ``predicted_group``, the most frequent ``known_group`` among similar training calls.

    Repair duration is the strongest predictor. If too few calls match, fall back to a coarser
    feature set and finally to the global mode. Groups are free text, so the model is a joined
    lookup table, which supports any number of classes. Without labeled data, predictions are null.
    """
    bucket_cols = {
        "work_class": _duration_bucket("work_min"),
        "prep_class": _duration_bucket("prep_min"),
    }
    labeled_df = train_df.filter(F.col("known_group").isNotNull()).withColumns(
        bucket_cols
    )
    votes_df = materialize(
        labeled_df.groupBy("known_group", *SIMILARITY_FEATURE_SETS[0]).count()
    )
    global_mode = _majority_vote(votes_df, []).first().winner

    scored_df = calls_df.withColumns(bucket_cols)
    candidate_cols = []
    for feature_cols in SIMILARITY_FEATURE_SETS:
        candidate_cols.append(f"_guess{len(candidate_cols)}")
        lookup_df = _majority_vote(votes_df, feature_cols).filter(
            F.col("count") >= MIN_VOTES
        )
        scored_df = join_lookup(
            scored_df,
            lookup_df.select(*feature_cols, F.col("winner").alias(candidate_cols[-1])),
            feature_cols,
            "left",
            spread_by=salt_with_partition_id("started_at"),
            null_safe=True,
        )
    prediction = F.coalesce(*candidate_cols, F.lit(global_mode))
    return scored_df.select(*calls_df.columns, prediction.alias("predicted_group"))


def _majority_vote(votes_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the call ``count`` and most frequent group (``winner``) per feature combination."""
    sort_key = F.struct(-F.col("count"), "known_group")
    return (
        votes_df.groupBy(*feature_cols, "known_group")
        .agg(*sum_columns("count"))
        .groupBy(*feature_cols)
        .agg(F.min(sort_key)["known_group"].alias("winner"), *sum_columns("count"))
    )


def _duration_bucket(minutes_col: str) -> Column:
    """Bucket a duration on a log scale, where the duration doubles every two buckets."""
    duration = F.when(F.col(minutes_col) < 0, 0).otherwise(F.col(minutes_col))
    return F.floor(2 * F.log2(1 + duration))
