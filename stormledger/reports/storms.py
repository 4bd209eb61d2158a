"""Storm detection by spatiotemporal clustering of weather-caused occurrences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.geo import great_circle_km
from stormledger.model.access import Model, open_model
from stormledger.operators.components import connected_components
from stormledger.operators.joins import join_dimension
from stormledger.operators.spatial import find_neighbor_cells, with_grid_cell
from stormledger.reports.common import MUNICIPALITY_DAY, count_daily_occurrences
from stormledger.storage.scratch import materialize


def storm_clusters(
    spark: SparkSession, folder: str, *, radius_km: float = 50.0, times_usual: int = 3
) -> DataFrame:
    """Return one row per storm with its date range, extent and weather-caused occurrence count.

    A municipality-day is stormy if its weather-caused occurrences exceed ``times_usual`` times the
    municipality's daily mean. A storm is a connected component of stormy days, where two are
    adjacent if they are at most one day and ``radius_km`` apart.
    """
    model = open_model(spark, folder)
    return group_into_storms(_find_stormy_days(model, times_usual), radius_km)


def group_into_storms(stormy_days: DataFrame, radius_km: float) -> DataFrame:
    """Cluster municipality-days with coordinates and ``weather_occurrences`` into storms.

    Rows that share a grid cell and date are all adjacent, so they form a single graph node. Each
    row is checked once against each neighboring node, and the semi join stops at the first match.
    """
    gridded_days = with_grid_cell(stormy_days, radius_km)
    gridded_days = materialize(
        gridded_days.withColumn("node", _node_id("cell", F.col("local_date")))
    )
    components = connected_components(_build_adjacency_edges(gridded_days, radius_km))
    first_arrival = F.min(F.struct("arrival", "municipality_code"))
    return (
        gridded_days.join(components, "node", "left")
        .groupBy("municipality_code", F.coalesce("component", "node").alias("storm"))
        .agg(
            F.min("local_date").alias("arrival"),
            F.max("local_date").alias("departure"),
            F.count("*").alias("days"),
            F.sum("weather_occurrences").alias("damage"),
        )
        .groupBy("storm")
        .agg(
            first_arrival["arrival"].alias("first_day"),
            first_arrival["municipality_code"].alias("first_municipality"),
            F.max("departure").alias("last_day"),
            F.count("*").alias("municipalities"),
            F.sum("days").alias("municipality_days"),
            F.sum("damage").alias("occurrences"),
        )
        .drop("storm")
    )


def _find_stormy_days(model: Model, times_usual: int) -> DataFrame:
    daily_count = F.col("weather_occurrences")
    return (
        count_daily_occurrences(model)
        .filter((daily_count > 0) & model.study.covers("local_date"))
        .join(model.places, "municipality_code")
        .withColumn(
            "in_period",
            F.sum(daily_count).over(Window.partitionBy("municipality_code")),
        )
        .filter(model.study.days * daily_count > times_usual * F.col("in_period"))
        .select(*MUNICIPALITY_DAY, daily_count, "latitude", "longitude")
    )


def _node_id(cell: str, day: Column) -> Column:
    return F.concat_ws(" ", cell, day)


def _build_adjacency_edges(gridded_days: DataFrame, radius_km: float) -> DataFrame:
    """Build edges from each node to nodes within ``radius_km`` on the same or the next day."""
    neighbors = find_neighbor_cells(
        gridded_days.select("latitude", "longitude").distinct(), radius_km
    )
    neighbor_ids = (
        _node_id("near_cell", F.date_add("local_date", offset)) for offset in (0, 1)
    )
    candidates = join_dimension(
        gridded_days, neighbors, ["cell"], "inner", spread_by="municipality_code"
    )
    candidates = candidates.select(
        F.col("node").alias("a"),
        F.explode(F.array(*neighbor_ids)).alias("b"),
        "latitude",
        "longitude",
    )
    targets = gridded_days.select("node", "latitude", "longitude").toDF(
        "node", "north", "east"
    )
    is_within_radius = (
        great_circle_km("latitude", "longitude", "north", "east") <= radius_km
    )
    return (
        candidates.filter(F.col("a") != F.col("b"))
        .join(targets, (F.col("b") == F.col("node")) & is_within_radius, "left_semi")
        .select("a", "b")
    )
