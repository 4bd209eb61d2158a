"""Select crew base locations to maximize coverage of occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.geo import great_circle_km
from stormledger.model.access import open_model
from stormledger.operators.frames import create_literal_df
from stormledger.operators.spatial import sum_within_radius
from stormledger.reports.common import get_occurrences_with_municipality
from stormledger.storage.scratch import materialize

_SCHEMA = (
    "round_no int, municipality_code string, new_occurrences bigint, covered_pct double"
)


def crew_base_locations(
    spark: SparkSession, folder: str, *, bases: int = 10, radius_km: float = 50.0
) -> DataFrame:
    """Return base sites in order of marginal gain, with cumulative coverage of occurrences."""
    model = open_model(spark, folder)
    by_municipality = get_occurrences_with_municipality(model).groupBy(
        "municipality_code"
    )
    return choose_bases(
        model.places,
        by_municipality.agg(F.count("*").alias("demand")),
        bases,
        radius_km,
    )


def choose_bases(
    places: DataFrame, demand: DataFrame, bases: int, radius_km: float
) -> DataFrame:
    """Select bases greedily, each time picking the site that covers the most uncovered ``demand``.

    Greedy maximum coverage achieves at least 63% of the optimum. Each site's gain is computed once
    and then updated incrementally: newly covered demand is subtracted only from sites near the new
    base. Each iteration collects only the best row to the driver.
    """
    join_key = "municipality_code"
    uncovered = materialize(places.join(demand.filter(F.col("demand") > 0), join_key))
    total_demand = uncovered.agg(F.zeroifnull(F.sum("demand"))).first()[0]
    demand_in_radius = sum_within_radius(
        places, join_key, uncovered, "demand", radius_km
    )
    candidates = places.join(
        demand_in_radius.withColumnRenamed("demand", "gain"), join_key
    )

    selected = []
    covered_demand = 0
    while covered_demand < total_demand and len(selected) < bases:
        candidates = materialize(candidates.filter(F.col("gain") > 0))
        best = candidates.orderBy(F.desc("gain"), join_key).first()
        covered_demand += best.gain
        selected.append(
            (
                len(selected) + 1,
                best[join_key],
                best.gain,
                100 * covered_demand / total_demand,
            )
        )

        distance_km = great_circle_km(
            "latitude", "longitude", F.lit(best.latitude), F.lit(best.longitude)
        )
        neighbors = candidates.filter(distance_km <= 2 * radius_km + 1)
        overlap = sum_within_radius(
            neighbors,
            join_key,
            uncovered.filter(distance_km <= radius_km),
            "demand",
            radius_km,
        )
        updated_gain = F.col("gain") - F.zeroifnull("demand")
        candidates = (
            candidates.join(overlap, join_key, "left")
            .withColumn("gain", updated_gain)
            .drop("demand")
        )
        uncovered = uncovered.filter(distance_km > radius_km)
    return create_literal_df(places.sparkSession, _SCHEMA, selected)
