"""Predict an occurrence's service time from the features available when it is reported."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns
from stormledger.functions.numbers import clamp, is_finite
from stormledger.model.access import open_model
from stormledger.reports.common import STAGE_MINUTES, total_min
from stormledger.storage.scratch import materialize

PREDICTORS = (
    "cause_group",
    "cause_detail",
    "municipality_code",
    "set_code",
    "started_at",
)
# Feature hashing fixes the number of coefficients regardless of category cardinality.
HASHED_FEATURES = 1 << 15
# Regularization halves the estimated effect of a location or cause with this many occurrences.
SHRINKAGE_OCCURRENCES = 30


def predict_service_time(spark: SparkSession, folder: str) -> DataFrame:
    """Predict minutes for the last complete year's timed occurrences, training on earlier years."""
    model = open_model(spark, folder)
    test_year = model.study.last_complete_year
    file_year = F.col("file_year")
    df = materialize(
        model.called_occurrences(
            "occurrence_key", "file_year", *PREDICTORS, *STAGE_MINUTES
        )
        .withColumn("actual_min", total_min())
        .filter((F.col("actual_min") > 0) & (file_year <= test_year))
        .drop(*STAGE_MINUTES)
    )
    predictions = predict_minutes(
        df.filter(file_year < test_year), df.filter(file_year == test_year)
    )
    return predictions.select("occurrence_key", "actual_min", "predicted_min")


def predict_minutes(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``predicted_min`` to ``test_df``, training on positive ``actual_min`` in ``train_df``.

    Service times are long-tailed, so the ridge regression is fitted to their logarithm: cause,
    location and time of day have multiplicative effects. Predictions are null without training data.
    """
    features = _build_features()
    grouped_df = materialize(
        train_df.filter(is_finite("actual_min"))
        .groupBy(*alias_columns(features))
        .agg(F.avg(F.ln("actual_min")).alias("label"), F.count("*").alias("weight"))
    )
    n_rows, lower, upper = grouped_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not n_rows:
        return test_df.withColumn("predicted_min", F.lit(None).cast("double"))

    cols = list(features)
    hasher = FeatureHasher(
        inputCols=cols,
        categoricalCols=cols,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=SHRINKAGE_OCCURRENCES / n_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(hasher.transform(grouped_df))
    scored_df = regression.transform(hasher.transform(test_df.withColumns(features)))
    clamped_prediction = clamp("prediction", lower, upper)
    return scored_df.select(
        *test_df.columns, F.exp(clamped_prediction).alias("predicted_min")
    )


def _build_features() -> dict[str, Column]:
    return {
        "group_feature": F.upper("cause_group"),
        "detail_feature": F.upper("cause_detail"),
        "place_feature": F.col("municipality_code"),
        "set_feature": F.col("set_code"),
        "time_of_day": F.floor(F.hour("started_at") / 3),
    }
