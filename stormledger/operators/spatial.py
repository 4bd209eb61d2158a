"""Exact proximity searches between points with a ``latitude`` and a ``longitude``.

Points are paired only through an equi-join on grid cells. Cells are 3D cubes rather than squares
on a map, so the poles and the antimeridian need no special handling. Chord distance never exceeds
great-circle distance, so a 3D search cannot miss a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.geo import chord_km, great_circle_km, position_km
from stormledger.functions.numbers import clamp
from stormledger.operators.ranking import top_n_per_group

_AXES = ["_x", "_y", "_z"]
_CELL = [f"_cell{axis}" for axis in _AXES]

# Cell width doubles at each level; a single top-level cell contains the whole Earth.
_FINEST_CELL_KM = 0.25
_TOP_LEVEL = 16
# Tolerance that exceeds the floating-point error of a position.
_MARGIN_KM = 1e-6

_TARGET_COLUMN_RENAMES = {"latitude": "_latitude", "longitude": "_longitude"}


def sum_within_radius(
    points_df: DataFrame,
    point_key: str,
    targets_df: DataFrame,
    value_col: str,
    radius_km: float,
) -> DataFrame:
    """Sum ``value_col`` over the targets at most ``radius_km`` away, for each ``point_key``.

    Points with no target in range are omitted. Cells whose targets are all in range contribute one
    pre-aggregated row, so per-target distances are computed only for boundary cells.
    """
    chord = chord_km(radius_km)
    cell_width = F.lit(max(radius_km, _FINEST_CELL_KM))
    locations_df = targets_df.groupBy("latitude", "longitude").agg(
        F.sum(value_col).alias(value_col)
    )
    locations_df = _assign_cell(_with_position(locations_df), cell_width)
    cell_summary_df = locations_df.groupBy(*_CELL).agg(
        F.sum(value_col).alias(value_col), *_bounding_box()
    )
    positions_df = _with_position(points_df.select(point_key, "latitude", "longitude"))
    candidates_df = _explode_neighbor_cells(positions_df, cell_width, cell_width).join(
        cell_summary_df, _CELL
    )

    is_inside = _far_corner_km() <= chord - _MARGIN_KM
    boundary_df = (
        candidates_df.filter(~is_inside & (_near_corner_km() <= chord + _MARGIN_KM))
        .select(point_key, "latitude", "longitude", *_CELL)
        .join(
            locations_df.drop(*_AXES).withColumnsRenamed(_TARGET_COLUMN_RENAMES), _CELL
        )
        .filter(_distance_km() <= radius_km)
    )
    matches_df = (
        candidates_df.filter(is_inside)
        .select(point_key, value_col)
        .unionByName(boundary_df.select(point_key, value_col))
    )
    return matches_df.groupBy(point_key).agg(F.sum(value_col).alias(value_col))


def with_grid_cell(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Add a grid ``cell`` ID such that any two points in a cell are within ``radius_km``."""
    gridded_df = _assign_cell(
        _with_position(points_df), _cell_width_for_radius(radius_km)
    )
    return gridded_df.select(*points_df.columns, _cell_name().alias("cell"))


def find_neighbor_cells(points_df: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``cell`` from ``with_grid_cell`` with its non-empty neighbors, as ``near_cell``.

    Any two points within the radius fall in one of these pairs. A cell has at most 125 neighbors,
    including itself.
    """
    positions_df = _with_position(
        with_grid_cell(points_df.select("latitude", "longitude"), radius_km)
    )
    search_radius = F.lit(chord_km(radius_km) + _MARGIN_KM)
    neighbors_df = _explode_neighbor_cells(
        positions_df, search_radius, _cell_width_for_radius(radius_km)
    )
    pairs_df = neighbors_df.select("cell", _cell_name().alias("near_cell")).distinct()
    occupied_df = positions_df.select(F.col("cell").alias("near_cell")).distinct()
    return pairs_df.join(occupied_df, "near_cell", "left_semi")


def find_nearest_neighbors(
    points_df: DataFrame,
    point_key: str,
    targets_df: DataFrame,
    target_key: str,
    *,
    count: int,
    per: Sequence[str] = (),
    digits: int = 1,
) -> DataFrame:
    """Find each point's ``count`` nearest targets in each ``per`` group, with no distance limit.

    Adds ``rank_no`` and ``distance_km``. Distances are rounded half-to-even to ``digits`` decimal
    places before ranking, and ties are broken by the lowest ``target_key``.
    """
    # Among targets with identical coordinates, only the first `count` can ever be selected.
    location_keys = [*per, "latitude", "longitude"]
    eligible_df = top_n_per_group(
        targets_df.select(target_key, *location_keys),
        location_keys,
        [target_key],
        count,
    )
    target_cells_df = _explode_grid_levels(_with_position(eligible_df.drop("rank_no")))
    positions_df = _with_position(points_df.select(point_key, "latitude", "longitude"))

    # Pad the search radius: a target just outside it may still tie after rounding.
    radius = F.col("_reach") + 1.1 * 10.0**-digits
    level = clamp(F.ceil(F.log2(radius / _FINEST_CELL_KM)), 0, _TOP_LEVEL).cast("int")
    queries_df = _compute_search_radius(
        positions_df, target_cells_df, per, count
    ).withColumn("_level", level)
    distance = F.bround(_distance_km(), digits).cast(f"decimal(18,{digits})")
    candidates_df = (
        _explode_neighbor_cells(queries_df, radius, _cell_km())
        .join(
            target_cells_df.drop(*_AXES).withColumnsRenamed(_TARGET_COLUMN_RENAMES),
            [*_CELL, "_level", *per],
        )
        .select(point_key, *per, target_key, distance.alias("distance_km"))
    )
    return top_n_per_group(
        candidates_df, [point_key, *per], ["distance_km", target_key], count
    )


def _compute_search_radius(
    points_df: DataFrame, target_cells_df: DataFrame, per: Sequence[str], count: int
) -> DataFrame:
    """Compute a radius, ``_reach``, covering ``count`` targets (all, if fewer) per point and group.

    Any cell containing the point and enough targets gives an upper bound: the distance to the
    farthest corner of their bounding box. Taking the minimum keeps searches narrow in dense areas.
    """
    eligible_cells_df = (
        target_cells_df.groupBy(*per, "_level", *_CELL)
        .agg(F.count("*").alias("_targets"), *_bounding_box())
        .filter((F.col("_targets") >= count) | (F.col("_level") == _TOP_LEVEL))
    )
    return (
        _explode_grid_levels(points_df)
        .join(eligible_cells_df, [*_CELL, "_level"])
        .groupBy(*points_df.columns, *per)
        .agg(F.min(_far_corner_km()).alias("_reach"))
    )


def _bounding_box() -> list[Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group of points."""
    return [
        *(F.min(axis).alias(f"_min{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"_max{axis}") for axis in _AXES),
    ]


def _far_corner_km() -> Column:
    x, y, z = (
        F.greatest(
            F.col(axis) - F.col(f"_min{axis}"), F.col(f"_max{axis}") - F.col(axis)
        )
        for axis in _AXES
    )
    return F.sqrt(x**2 + y**2 + z**2)


def _near_corner_km() -> Column:
    x, y, z = (
        F.greatest(
            F.col(f"_min{axis}") - F.col(axis),
            F.col(axis) - F.col(f"_max{axis}"),
            F.lit(0),
        )
        for axis in _AXES
    )
    return F.sqrt(x**2 + y**2 + z**2)


def _cell_width_for_radius(radius_km: float) -> Column:
    """Return the width of a cell whose diagonal is just under the radius."""
    return F.lit(max(0.57 * chord_km(radius_km), _MARGIN_KM))


def _cell_name() -> Column:
    return F.concat_ws(",", *_CELL)


def _distance_km() -> Column:
    return great_circle_km(*_TARGET_COLUMN_RENAMES, *_TARGET_COLUMN_RENAMES.values())


def _cell_km() -> Column:
    return _FINEST_CELL_KM * F.pow(2.0, "_level")


def _with_position(points_df: DataFrame) -> DataFrame:
    return points_df.withColumns(dict(zip(_AXES, position_km("latitude", "longitude"))))


def _assign_cell(points_df: DataFrame, cell_km: Column) -> DataFrame:
    return points_df.withColumns(
        {
            cell_col: F.floor(F.col(axis) / cell_km)
            for cell_col, axis in zip(_CELL, _AXES)
        }
    )


def _explode_grid_levels(points_df: DataFrame) -> DataFrame:
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL)))
    return _assign_cell(points_df.withColumn("_level", levels), _cell_km())


def _explode_neighbor_cells(
    points_df: DataFrame, radius_km: Column, cell_km: Column
) -> DataFrame:
    """Emit one row per point and cell in range: at most 27 per point if cell width >= radius."""
    for cell_col, axis in zip(_CELL, map(F.col, _AXES)):
        first = F.floor((axis - radius_km) / cell_km)
        last = F.floor((axis + radius_km) / cell_km)
        points_df = points_df.withColumn(cell_col, F.explode(F.sequence(first, last)))
    return points_df
