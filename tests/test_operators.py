"""Tests comparing generic operators to brute-force results on hot keys, ties and nulls."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from math import nextafter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.operators import frames, memberships, statistics
from stormledger.operators.components import connected_components
from stormledger.operators.frames import (
    create_literal_df,
    repeat_rows,
    with_grand_total,
)
from stormledger.operators.joins import join_lookup, join_null_safe
from stormledger.operators.memberships import (
    MAX_SMALL_GROUP_SIZE,
    count_connected_members,
)
from stormledger.operators.picking import first_per_key, last_per_key
from stormledger.operators.ranking import with_top_n_rank, rank_all
from stormledger.operators.sequences import (
    range_partition_and_sort,
    merge_intervals,
    with_lag,
    with_preceding_sum,
)
from stormledger.operators.sizing import HOT_KEY_ROWS, materialize_and_check_size
from stormledger.operators.spatial import find_nearest_neighbors, sum_within_radius
from stormledger.operators.statistics import Percentile, median, summarize
from stormledger.session import default_settings
from stormledger.storage.scratch import materialize
from tests.support import brute_force
from tests.support.rows import assert_same_rows, make_df, collect_sorted_rows

FRACTIONS = (0, 0.25, 0.5, 0.95, 1)
PERCENTILES = {
    f"p{i}": Percentile("value", fraction) for i, fraction in enumerate(FRACTIONS)
}
POINTS_SCHEMA = "name string, latitude double, longitude double"


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast so small inputs run in multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


def test_first_and_last_per_key_select_one_row_and_prefer_non_nulls(spark):
    df = make_df(
        spark, "key int, a int, b string", [(1, None, "x"), (1, 2, None), (1, 3, "a")]
    )
    assert collect_sorted_rows(
        first_per_key(df, ["key"], ["a", "b"], n=F.count("*"))
    ) == [(1, 3, 2, None)]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["a", "b"])) == [(1, 3, "a")]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [([], (1,)), (["a"], (1, 2)), (["b"], (1, "y")), (["c"], (1, 9))],
)
def test_first_per_key_selects_same_row_regardless_of_projection(spark, keep, expected):
    rows = [(1, None, "a", 0), (1, 2, None, 1), (1, 2, "y", 9), (1, 3, "a", 2)]
    df = make_df(spark, "key int, a int, b string, c int", rows)
    assert collect_sorted_rows(
        first_per_key(df, ["key"], ["a", "b", "c"], keep=keep)
    ) == [expected]


def test_percentiles_match_numpy(spark, any_size, many_tasks):
    rng = Random(1)
    groups = {
        "hot": [rng.lognormvariate(5, 1) for _ in range(3000)],
        "ties": [1.0] * 500 + [2.0] * 500,
        "signs": [-1e300, -3.5, -0.0, 0.0, 5e-324, 7.0, 1e295, 1e300],
        "edges": [nextafter(128, 0), 128.0, nextafter(128, 200), 127.5, 129.0],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key string, value double", [*rows, ("unmeasured", None)])

    expected = [
        (key, len(values) + 1, *map(float, np.quantile(values, FRACTIONS)))
        for key, values in groups.items()
    ]
    assert_same_rows(
        summarize(df, ["key"], size=F.count("*"), **PERCENTILES),
        [*expected, ("unmeasured", 1, *[None] * len(FRACTIONS))],
    )


def test_oversized_buckets_are_split_until_percentile_is_exact(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(statistics, "MAX_SORTED_VALUES", 5)
    values = [1000 + step * 2.0**-40 for step in range(401)]
    result_df = summarize(
        make_df(spark, "value double", zip(values)), [], **PERCENTILES
    )
    assert collect_sorted_rows(result_df) == [
        tuple(values[int(400 * fraction)] for fraction in FRACTIONS)
    ]


def test_only_hot_keys_are_bucketed(spark, at_scale, monkeypatch):
    materialized_dfs = []

    def spy_materialize(buckets_df):
        materialized_dfs.append(materialize(buckets_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(statistics, "materialize", spy_materialize)
    regular_rows = [
        (str(key), key + step) for key in range(200) for step in (0.0, 1.0, 4.0, 9.0)
    ]
    hot_rows = [("hot", float(step)) for step in range(1001)]
    df = make_df(spark, "key string, value double", regular_rows + hot_rows)

    expected = [("hot", 500.0), *((str(key), key + 2.5) for key in range(200))]
    assert_same_rows(summarize(df, ["key"], middle=median("value")), expected)
    assert {
        bucket.key for buckets_df in materialized_dfs for bucket in buckets_df.collect()
    } == {"hot"}


@pytest.mark.parametrize("weight", [None, "repeats"])
def test_percentiles_are_independent_of_hot_key_threshold(
    spark, at_scale, many_tasks, weight
):
    rng = Random(3)
    group_sizes = {
        ("a", None): 400,
        (None, "a"): 7,
        (None, None): 30,
        ("a", "a"): 2,
        ("b", ""): 1,
    }
    rows = [
        (*key, rng.uniform(-50, 900), rng.choice([None, 1, 2, 70]))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    mixed_sign_values = [-1e300, -3.5, -0.0, 0.0, 5e-324, 7.0, 1e295, 1e300]
    boundary_values = [nextafter(128, 0), 128.0, nextafter(128, 200), 127.5, 129.0]
    rows += [("signs", "", value, None) for value in mixed_sign_values]
    rows += [("edges", "", value, None) for value in boundary_values]
    weighted_rows = [(*row, rng.choice([1, 1, 2, 5, 2**33])) for row in rows]
    df = make_df(
        spark,
        "kind string, code string, value double, n int, repeats bigint",
        weighted_rows,
    )

    def summarize_with_threshold(hot_key_threshold: int) -> set:
        spark.conf.set(HOT_KEY_ROWS, hot_key_threshold)
        result_df = summarize(
            df, ["kind", "code"], weight=weight, n=median("n"), **PERCENTILES
        )
        return set(result_df.collect())

    all_hot, some_hot, none_hot = map(summarize_with_threshold, (1, 20, 10**9))
    assert len(all_hot) == len(group_sizes) + 2
    assert all_hot == some_hot == none_hot


def test_weights_count_as_repeated_rows(spark, any_size):
    weighted_df = make_df(spark, "value int, n bigint", [(1, 5), (10, 3), (40, 2)])
    expected = np.quantile([1] * 5 + [10] * 3 + [40] * 2, FRACTIONS)
    assert_same_rows(
        summarize(weighted_df, [], weight="n", **PERCENTILES), [map(float, expected)]
    )


def test_global_summary_returns_one_row_for_empty_input(spark, any_size):
    empty_df = make_df(spark, "value double", [(1.0,)]).filter("value < 0")
    assert collect_sorted_rows(
        summarize(empty_df, [], n=F.count("*"), middle=median("value"))
    ) == [(0, None)]


def test_all_rows_are_ranked_without_gaps(spark, any_size, many_tasks):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.randint(0, 3), n) for n in range(500)
    ]
    rank_by_key = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        rank_by_key[row[0]] += 1
        expected.append((*row, rank_by_key[row[0]]))
    scores_df = make_df(spark, "kind string, score int, id int", rows)
    assert_same_rows(rank_all(scores_df, ["kind"], [F.desc("score"), "id"]), expected)


def test_top_n_ranks_only_eligible_rows(spark):
    df = make_df(
        spark, "id int, size int", [(1, 29), (2, 30), (3, None), (4, 99), (5, 31)]
    )
    ranked_df = with_top_n_rank(df, "id", ["id"], 2, "place", F.col("size") >= 30)
    assert collect_sorted_rows(ranked_df, "id", "place") == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 2),
        (5, None),
    ]


def test_grand_total_is_added_to_every_row(spark):
    df = make_df(spark, "n bigint", [(1,), (None,), (4,)])
    assert collect_sorted_rows(with_grand_total(df, "n", "total")) == [
        (None, 5),
        (1, 5),
        (4, 5),
    ]


def test_empty_literal_df_preserves_schema(spark):
    empty_df = create_literal_df(spark, "n bigint, day date")
    assert (empty_df.dtypes, empty_df.count()) == (
        [("n", "bigint"), ("day", "date")],
        0,
    )


def test_literal_df_round_trips_values(spark):
    texts = ["it's", "\\n", "a\nb\t", "${spark.app.name}", "ação 🌩", "", "--", None]
    rows = [(text, 2**40, 1e-300, date(2024, 2, 29)) for text in texts] + [
        ("x", -3, None, None)
    ]
    assert_same_rows(
        create_literal_df(spark, "text string, n bigint, x double, day date", rows),
        rows,
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("", 2, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, many_tasks, how):
    keys = ["hot"] * 300 + ["absent"] * 100 + [None] * 100 + ["cold", "lone"]
    df = make_df(spark, "id int, key string", enumerate(keys))
    lookup_df = make_df(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(salted_df, df.join(lookup_df, ["key"], how))


def test_salted_join_distributes_hot_key_across_partitions(spark, at_scale, many_tasks):
    df = make_df(spark, "id int, key string", enumerate(["hot"] * 2000))
    lookup_df = make_df(spark, "key string", [["hot"]])
    joined_df = join_lookup(df, lookup_df, ["key"], "left", spread_by="id")
    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.selectExpr("spark_partition_id()", "key"))
    )
    assert max(rows_per_partition.values()) < 2000 / 3


def test_lag_crosses_range_partitions_and_preserves_nulls(spark, any_size, many_tasks):
    rng = Random(3)
    steps = sorted(rng.sample(range(200), 70))
    values = [rng.choice([None, step]) for step in steps]
    df = make_df(spark, "key int, step int, value int", zip([None] * 70, steps, values))
    result_df = with_lag(df, ["key"], ["step"], "value", "previous")
    assert collect_sorted_rows(result_df, "step", "previous") == list(
        zip(steps, [None, *values])
    )


def test_range_partitioning_balances_hot_key_within_one_second(spark, many_tasks):
    rows = [("hot", datetime(2023, 1, 1, microsecond=step)) for step in range(2000)]
    partitioned_df = range_partition_and_sort(
        make_df(spark, "key string, at timestamp_ntz", rows), ["key"], ["at"]
    )
    range_ids = [
        range_id for _, range_id in collect_sorted_rows(partitioned_df, "at", "_range")
    ]
    assert (
        range_ids == sorted(range_ids) and max(Counter(range_ids).values()) < 2000 / 4
    )


def test_overlapping_intervals_are_merged(spark, any_size, many_tasks):
    rng = Random(4)
    intervals = []
    for key in ["busy"] * 400 + [None] * 30 + ["quiet"] * 5 + ["once"]:
        start = datetime(2023, 1, 1) + timedelta(days=rng.randrange(700))
        days = rng.choices([0, 0.5, 1, 2, 40], [20, 20, 20, 5, 1])[0]
        intervals.append((key, start, start + timedelta(days=days)))

    merged_by_key = defaultdict(list)
    for key, start, end in sorted(intervals, key=lambda interval: interval[1]):
        merged = merged_by_key[key]
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, merged[-1][1] if merged else None])

    df = make_df(
        spark, "key string, started_at timestamp_ntz, ended_at timestamp_ntz", intervals
    )
    expected = [
        (key, *interval) for key, merged in merged_by_key.items() for interval in merged
    ]
    assert_same_rows(merge_intervals(df, ["key"]), expected)


def generate_points(
    rng: Random, prefix: str, count: int
) -> list[tuple[str, float, float]]:
    """Generate a mix of dense, sparse, antimeridian, near-polar and coincident points."""
    areas = [
        (-8, -35, 0.003),
        (-8, -37, 2),
        (0, 180, 0.5),
        (89.5, 0, 0.5),
        (-8.5, -36, 0),
    ]
    return [
        (f"{prefix}{n}", latitude + rng.uniform(-r, r), longitude + rng.uniform(-r, r))
        for n, (latitude, longitude, r) in enumerate(rng.choices(areas, k=count))
    ]


def test_nearest_neighbors_match_brute_force(spark):
    rng = Random(5)
    places = [*generate_points(rng, "place", 60), ("antipode", 8.0, 145.0)]
    stations_by_year = {
        2021: generate_points(rng, "s", 600),
        2022: generate_points(rng, "s", 2),
    }

    expected = []
    for (place, *origin), (year, stations) in product(places, stations_by_year.items()):
        distances = sorted(
            (Decimal(f"{brute_force.distance_km(origin, target):.1f}"), name)
            for name, *target in stations
        )
        expected += [
            (place, year, name, km, rank)
            for rank, (km, name) in enumerate(distances[:3], 1)
        ]

    targets_df = make_df(
        spark,
        "year int, station string, latitude double, longitude double",
        [
            (year, *station)
            for year, stations in stations_by_year.items()
            for station in stations
        ],
    )
    result_df = find_nearest_neighbors(
        make_df(spark, POINTS_SCHEMA, places),
        "name",
        targets_df,
        "station",
        count=3,
        per=["year"],
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("radius_km", [0, 50, 30_000])
def test_sum_within_radius_matches_brute_force(spark, radius_km):
    points = generate_points(Random(6), "p", 150)
    expected = Counter()
    for (name, *origin), (weight, (_, *target)) in product(
        points, enumerate(points, 1)
    ):
        if brute_force.distance_km(origin, target) <= radius_km:
            expected[name] += weight
    weighted_points = [(*point, weight) for weight, point in enumerate(points, 1)]
    places_df = make_df(spark, f"{POINTS_SCHEMA}, weight bigint", weighted_points)
    assert_same_rows(
        sum_within_radius(places_df, "name", places_df, "weight", radius_km),
        expected.items(),
    )


def test_connected_components_of_chains_stars_and_cycles(spark, any_size):
    chain = Random(7).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((100, n) for n in range(101, 160)),
        (200, 201),
        (201, 200),
    ]
    labels_df = connected_components(
        make_df(spark, "a int, b int", [*edges, (300, 300), (None, 5)])
    )

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(labels_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force.find_connected_components(edges).values()
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("counted_groups", [2, 16])
def test_connected_member_counts_across_large_and_small_groups(
    spark, monkeypatch, counted_groups
):
    monkeypatch.setattr(memberships, "COUNTED_GROUPS", counted_groups)
    rng = Random(8)
    large_size = 3 * MAX_SMALL_GROUP_SIZE
    groups = [
        range(large_size),
        range(large_size),
        range(large_size - 5, 2 * large_size),
        [500],
        [600, 601, 600],
    ]
    groups += [rng.sample(range(200), rng.randint(2, 3)) for _ in range(60)]
    groups += [rng.sample(range(200), MAX_SMALL_GROUP_SIZE + 4) for _ in range(20)]

    adjacency = defaultdict(set)
    for members in groups:
        for a, b in product(members, members):
            if a != b:
                adjacency[a].add(b)
    components = brute_force.find_connected_components(
        (a, b) for a, neighbors in adjacency.items() for b in neighbors
    )

    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    assert_same_rows(
        count_connected_members(
            make_df(spark, "number int, member int", rows), ["number"]
        ),
        [
            (a, len(adjacency[a]), len(components[a]), min(components[a]))
            for a in adjacency
        ],
    )


def test_groups_containing_all_members_are_counted_without_pair_explosion(
    spark, monkeypatch
):
    materialized_row_counts = []

    def spy_materialize(df):
        materialized_row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(memberships, "materialize", spy_materialize)
    memberships_df = spark.range(2000).selectExpr(
        "explode(array(-1, -2, id div 20)) number", "id member"
    )
    assert set(
        collect_sorted_rows(
            count_connected_members(memberships_df, ["number"]), "partners"
        )
    ) == {(1999,)}
    assert max(materialized_row_counts) <= memberships_df.count()


def test_running_totals_cross_range_partitions(spark, many_tasks):
    rng = Random(9)
    rows = [
        (rng.choice(["a", "a", None]), n, rng.choice([None, -2, 5])) for n in range(400)
    ]
    totals, expected = Counter(), []
    for key, step, value in rows:
        expected.append((key, step, value, totals[key]))
        totals[key] += value or 0
    df = make_df(spark, "key string, step int, value int", rows)
    assert_same_rows(
        with_preceding_sum(df, ["key"], ["step"], "value", "before"), expected
    )


def test_size_check_uses_row_count_and_does_not_rematerialize_scans(spark):
    scan_df = materialize(spark.range(300_000).selectExpr("1 AS one")).filter("one > 0")
    assert materialize_and_check_size(scan_df, 200_000) == (scan_df, False)
    assert materialize_and_check_size(scan_df, 300_000) == (scan_df, True)
    assert (
        materialize_and_check_size(scan_df.distinct(), 1)[0].inputFiles()
        != scan_df.inputFiles()
    )


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    chunk_size = frames.REPEATS_PER_ARRAY
    repeat_counts = {
        "once": 1,
        "edge": chunk_size,
        "beyond": chunk_size + 1,
        "hot": 12 * chunk_size + 5,
    }
    df = make_df(
        spark,
        "key string, times int",
        [*repeat_counts.items(), ("zero", 0), ("null", None)],
    )
    repeated_df = repeat_rows(df, "times", "no").withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = F.count("*"), F.count_distinct("no"), F.min("no"), F.max("no")
    actual = {
        key: stats
        for key, *stats in repeated_df.groupBy("key").agg(*agg_exprs).collect()
    }
    assert actual == {
        key: [count, count, 0, count - 1] for key, count in repeat_counts.items()
    }
    assert repeated_df.filter("key = 'hot'").select("task").distinct().count() > 3
