"""Tests comparing storm clusters and crew bases to brute-force results."""

from __future__ import annotations
from datetime import date
from itertools import product
from random import Random

import pytest
from stormledger.operators.spatial import with_grid_cell
from stormledger.reports.crew_bases import crew_base_locations
from stormledger.reports.storms import (
    _build_adjacency_edges,
    group_into_storms,
    storm_clusters,
)
from tests.support import brute_force
from tests.support.plain_sql import query_definition_rows
from tests.support.rows import make_df, collect_sorted_rows


@pytest.fixture(params=["sample", "messy"])
def folders(request) -> tuple[str, str]:
    """Return the paths of the raw deliveries and the warehouse built from them."""
    name = request.param
    return request.getfixturevalue(name), request.getfixturevalue(f"{name}_warehouse")


def find_neighbours_within_50_km(folder: str) -> dict[str, set[str]]:
    coordinates = {
        place["municipality_code"]: (place["latitude"], place["longitude"])
        for place in query_definition_rows(folder, "located_places")
    }
    return {
        a: {
            b
            for b in coordinates
            if brute_force.distance_km(coordinates[a], coordinates[b]) <= 50
        }
        for a in coordinates
    }


def generate_storm_days(spark, count: int, degrees: float):
    rng = Random(count)
    days = [
        (
            str(n),
            date(2023, 1, 1 + n % 6),
            1,
            degrees * rng.random(),
            degrees * rng.random(),
        )
        for n in range(count)
    ]
    base_schema = (
        "municipality_code string, local_date date, weather_occurrences bigint"
    )
    return days, make_df(
        spark, f"{base_schema}, latitude double, longitude double", days
    )


def test_sparse_storms_match_brute_force_without_small_input_fast_paths(
    spark, at_scale
):
    days, storm_days_df = generate_storm_days(spark, 300, degrees=6)
    edges = [
        (a, b)
        for a, b in product(days, days)
        if abs((a[1] - b[1]).days) <= 1 and brute_force.distance_km(a[3:], b[3:]) <= 50
    ]
    expected_sizes = sorted(
        (len(storm),)
        for storm in set(brute_force.find_connected_components(edges).values())
    )
    assert (
        collect_sorted_rows(group_into_storms(storm_days_df, 50), "municipality_days")
        == expected_sizes
    )


def test_dense_storm_has_bounded_edges_per_municipality_day(spark):
    _, storm_days_df = generate_storm_days(spark, 4000, degrees=0.2)
    nodes_df = with_grid_cell(storm_days_df, 50).selectExpr(
        "*", "concat_ws(' ', cell, local_date) AS node"
    )
    assert _build_adjacency_edges(nodes_df, 50).count() < 16 * 4000
    assert collect_sorted_rows(
        group_into_storms(storm_days_df, 50), "municipality_days"
    ) == [(4000,)]
