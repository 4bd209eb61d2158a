"""Predict daily counts of weather-caused occurrences from rainfall and wind gusts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.model.access import open_model
from stormledger.reports.weather_impact import join_weather_and_occurrences
from stormledger.storage.scratch import materialize

GUST_THRESHOLD_MS = 10


def predict_weather_outage_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and actual weather-caused occurrences per municipality-day with rain data.

    Scores days from the last complete year onward, training on earlier days.
    """
    model = open_model(spark, folder)
    daily_df = materialize(
        join_weather_and_occurrences(model, "rain_mm").select(
            "municipality_code",
            "local_date",
            "rain_mm",
            "gust_max_ms",
            F.col("weather_occurrences").alias("actual_occurrences"),
        )
    )
    is_train = F.year("local_date") < model.study.last_complete_year
    return predict_occurrences(
        daily_df.filter(is_train), daily_df.filter(~is_train)
    ).select(
        "municipality_code", "local_date", "actual_occurrences", "expected_occurrences"
    )


def predict_occurrences(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``expected_occurrences`` to ``test_df``, training on ``train_df.actual_occurrences``.

    Fits a Poisson regression in which weather multiplies each municipality's baseline rate. The
    baseline is smoothed toward the state rate with a pseudocount of one, so municipalities with no
    occurrences or no history do not get zero risk. Predictions are null without training data.
    """
    actual = F.col("actual_occurrences")
    state_rate, max_daily_count = train_df.agg(F.avg(actual), F.max(actual)).first()
    if not state_rate:
        return test_df.withColumn(
            "expected_occurrences", F.lit(state_rate).cast("double")
        )

    smoothed_rate = (F.sum(actual) + 1) / (F.count("*") + 1 / state_rate)
    rates_df = train_df.groupBy("municipality_code").agg(smoothed_rate.alias("rate"))
    log_baseline = F.ln(F.coalesce("rate", F.lit(state_rate)))
    features = _build_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")

    def prepare_features(df: DataFrame) -> DataFrame:
        joined_df = df.join(rates_df, "municipality_code", "left")
        return assembler.transform(
            joined_df.withColumns({"usual": log_baseline, **features})
        )

    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_occurrences",
        offsetCol="usual",
        regParam=0.01,
        tol=1e-3,
    ).fit(prepare_features(train_df))
    # Cap predictions so a faulty gauge cannot push them far above the historical maximum.
    capped = F.least("prediction", F.lit(2.0 * max_daily_count)).alias(
        "expected_occurrences"
    )
    return regression.transform(prepare_features(test_df)).select(
        *test_df.columns, capped
    )


def _build_features() -> dict[str, Column]:
    def log_excess(column: str, threshold: float) -> Column:
        """Return log1p of the excess over ``threshold``, or 0 for no excess or a null value."""
        return F.log1p(F.greatest(F.col(column).cast("double") - threshold, F.lit(0)))

    return {
        "wetness": log_excess("rain_mm", 0),
        "storminess": log_excess("gust_max_ms", GUST_THRESHOLD_MS),
    }
