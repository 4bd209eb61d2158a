"""Grouped aggregations with exact percentiles, for groups of any size.

Spark's built-in exact percentile buffers a group's values in one task's memory, so it is used only
when a row count confirms that the input is small. Otherwise, normal-sized groups are shuffled once
and their values sorted, while hot groups use histogram-based selection:

1. Count values per bucket (a "band"). A running sum over a group's bands identifies those that
   contain the target positions.
2. Recount only the values in those bands, using narrower bands, until each holds a single value.

This typically takes two passes and at most four. Counts are aggregated map-side, and window size
is bounded by the number of bands rather than the group size. This only pays off for hot groups: in
other groups, a task sees about one value per band and would shuffle a row for each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.columns import alias_columns, any_of
from stormledger.functions.numbers import clamp
from stormledger.operators.joins import join_lookup, salt_with_partition_id
from stormledger.operators.sequences import MAX_WINDOW_ROWS, preceding_rows_window
from stormledger.operators.sizing import hot_key_condition, materialize_and_check_size
from stormledger.storage.scratch import materialize

MAX_IN_MEMORY_VALUES = 1_000_000
# Number of significant bits used to assign values to bands in each pass.
BAND_BITS = (7, 22, 37)
# Bands with at most this many rows are split directly into individual values.
MAX_SORTED_VALUES = MAX_WINDOW_ROWS


@dataclass(frozen=True)
class Percentile:
    """The value at the zero-based position ``fraction * (n - 1)``, interpolated linearly."""

    column: str
    fraction: float

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"a percentile lies between 0 and 1, not at {self.fraction}"
            )


def median(column: str) -> Percentile:
    """Return the ``Percentile`` for the median: the middle value, or the mean of the middle two."""
    return Percentile(column, 0.5)


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    **statistics: Percentile | Column,
) -> DataFrame:
    """Return one row per group with the named statistics: percentiles or any Spark aggregate.

    As in SQL, null keys form groups, percentiles ignore nulls, and a global aggregation always
    returns one row. Values must be finite. Derived inputs are materialized once, so pass only the
    required columns. For pre-aggregated rows, ``weight`` is the frequency column for percentiles.
    """
    percentiles = {
        name: stat for name, stat in statistics.items() if isinstance(stat, Percentile)
    }
    if not percentiles:
        return rows.groupBy(*keys).agg(*alias_columns(statistics))

    columns = {spec.column for spec in percentiles.values()}
    rows, fits_in_memory = materialize_and_check_size(
        rows, MAX_IN_MEMORY_VALUES // len(columns)
    )
    if fits_in_memory:
        percentile_exprs = _in_memory_percentiles(percentiles, _weight_column(weight))
        return rows.groupBy(*keys).agg(*alias_columns(statistics | percentile_exprs))

    aggregates = {
        name: stat for name, stat in statistics.items() if name not in percentiles
    }
    aggregates_df = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *alias_columns(aggregates)
    )
    # The union yields up to two rows per group, each populating different columns.
    return (
        _percentiles_by_group_size(rows, keys, percentiles, weight)
        .unionByName(aggregates_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in statistics))
    )


def compute_percentiles(
    rows: DataFrame, column: str, fractions: Sequence[float], weight: str | None = None
) -> list[float | None]:
    """Compute and collect exact global percentiles of a column, for use as thresholds."""
    percentiles = {
        f"p{i}": Percentile(column, fraction) for i, fraction in enumerate(fractions)
    }
    counts_df = rows.groupBy(column).agg(F.sum(weight or F.lit(1)).alias("_count"))
    return list(summarize(counts_df, [], weight="_count", **percentiles).first())


def _weight_column(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _in_memory_percentiles(
    percentiles: Mapping[str, Percentile], frequency: Column
) -> dict[str, Column]:
    """Build Spark ``percentile`` expressions that share one aggregation buffer per column."""
    fractions = sorted({float(spec.fraction) for spec in percentiles.values()})

    def build_percentile_expr(spec: Percentile) -> Column:
        results = F.percentile(F.col(spec.column).cast("double"), fractions, frequency)
        return results[fractions.index(spec.fraction)]

    return {name: build_percentile_expr(spec) for name, spec in percentiles.items()}


def _percentiles_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    weight: str | None,
) -> DataFrame:
    """Use selection for hot groups and sorting for the rest. Both give identical results."""
    if not keys:
        return _select_percentiles(rows, keys, percentiles, _weight_column(weight))
    is_hot = hot_key_condition(rows, keys)
    if is_hot is None:
        return _percentiles_by_sorting(rows, keys, percentiles, weight)
    hot_df = _select_percentiles(
        rows.filter(is_hot), keys, percentiles, _weight_column(weight)
    )
    return _percentiles_by_sorting(
        rows.filter(~is_hot), keys, percentiles, weight
    ).unionByName(hot_df)


def _percentiles_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    weight: str | None,
) -> DataFrame:
    columns = dict.fromkeys(spec.column for spec in percentiles.values())
    array_cols = {column: f"_values_{i}" for i, column in enumerate(columns)}

    def collect_sorted(column: str) -> Column:
        entry = F.col(column).cast("double")
        if weight:
            weighted_entry = F.struct(
                entry.alias("value"), F.col(weight).cast("bigint").alias("repeats")
            )
            entry = F.when(entry.isNotNull() & F.isnotnull(weight), weighted_entry)
        return F.sort_array(F.collect_list(entry)).alias(array_cols[column])

    def build_percentile_expr(spec: Percentile) -> Column:
        entries = F.col(array_cols[spec.column])
        size, value_at = (
            (_total_weight, _weighted_value_at) if weight else (F.size, _value_at)
        )
        position = float(spec.fraction) * (size(entries) - 1)
        lower = value_at(entries, F.floor(position))
        upper = value_at(entries, F.ceil(position))
        return lower + (upper - lower) * (position % 1)

    # Repartition first: collecting lists map-side would sort and spill each task's entire input.
    # Group by the hash first so that the post-shuffle sort rarely has to compare full keys.
    return (
        rows.repartition(*keys)
        .groupBy(F.xxhash64(*keys), *keys)
        .agg(*map(collect_sorted, columns))
        .select(
            *keys,
            *(
                build_percentile_expr(spec).alias(name)
                for name, spec in percentiles.items()
            ),
        )
    )


def _value_at(values: Column, position: Column) -> Column:
    return F.get(values, position.cast("int"))


def _total_weight(entries: Column) -> Column:
    return F.aggregate(
        entries, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["repeats"]
    )


def _weighted_value_at(entries: Column, position: Column) -> Column:
    """Return the value at ``position`` in a sorted array, counting each entry ``repeats`` times."""

    def make_accumulator(cumulative_weight: Column, value: Column) -> Column:
        return F.struct(
            cumulative_weight.cast("bigint").alias("passed"),
            value.cast("double").alias("value"),
        )

    def merge(acc: Column, entry: Column) -> Column:
        next_acc = make_accumulator(acc["passed"] + entry["repeats"], entry["value"])
        return F.when(acc["passed"] <= position, next_acc).otherwise(acc)

    return F.aggregate(entries, make_accumulator(F.lit(0), F.lit(None)), merge)["value"]


def _select_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, Percentile],
    frequency: Column,
) -> DataFrame:
    columns = list(dict.fromkeys(spec.column for spec in percentiles.values()))
    as_doubles = F.array(*(F.col(column).cast("double") for column in columns))
    values = rows.select(
        *keys,
        frequency.alias("_weight"),
        F.posexplode(as_doubles).alias("_column", "_value"),
    ).filter(F.col("_value").isNotNull())

    def build_position_expr(spec: Percentile) -> Column:
        matches_column = F.col("_column") == columns.index(spec.column)
        return F.when(matches_column, float(spec.fraction) * (F.col("_total") - 1))

    positions = {name: build_position_expr(spec) for name, spec in percentiles.items()}
    is_target_band = any_of(map(_band_contains_position, positions.values()))
    return (
        _narrow_candidates(values, [*keys, "_column"], is_target_band)
        .groupBy(*keys)
        .agg(
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _narrow_candidates(
    values: DataFrame, group: list[str], is_target_band: Column
) -> DataFrame:
    """Return the individual values at each group's target positions, as ``_band``."""
    candidates_df = values.withColumns(
        {"_before": F.lit(0), "_total": F.lit(None).cast("bigint")}
    )
    for bits in BAND_BITS:
        band = _round_to_significant_bits("_value", bits)
        target_bands_df = materialize(
            _count_bands(candidates_df, group, band).filter(is_target_band)
        )
        candidates_df = join_lookup(
            values.withColumn("_band", band),
            target_bands_df,
            [*group, "_band"],
            "inner",
            spread_by=salt_with_partition_id("_value"),
            null_safe=True,
        ).drop("_band")
        if target_bands_df.filter(
            (F.col("_size") > MAX_SORTED_VALUES) & ~F.col("_one_value")
        ).isEmpty():
            break
    return _count_bands(candidates_df, group, F.col("_value")).filter(is_target_band)


def _count_bands(candidates_df: DataFrame, group: list[str], band: Column) -> DataFrame:
    """Split each parent band, identified by ``_before``, into narrower bands and count the values.

    ``_size`` is the band's count, ``_before`` the count of smaller values in the group, and
    ``_total`` the count for the whole group.
    """
    parent_keys = [*group, "_before"]
    offset_in_parent = F.zeroifnull(
        F.sum("_size").over(preceding_rows_window(parent_keys, ["_band"]))
    )
    parent_total = F.sum("_size").over(Window.partitionBy(*parent_keys))
    return (
        candidates_df.groupBy(*parent_keys, "_total", band.alias("_band"))
        .agg(
            F.sum("_weight").alias("_size"),
            (F.min("_value") == F.max("_value")).alias("_one_value"),
        )
        .select(
            *group,
            "_band",
            "_size",
            "_one_value",
            (F.col("_before") + offset_in_parent).alias("_before"),
            F.coalesce("_total", parent_total).alias("_total"),
        )
    )


def _band_contains_position(position: Column) -> Column:
    """Return a predicate matching bands that contain the floor or ceiling of ``position``."""
    band_start = F.col("_before")
    return (band_start <= F.ceil(position)) & (
        F.floor(position) < band_start + F.col("_size")
    )


def _round_to_significant_bits(value: str, bits: int) -> Column:
    """Round to ``bits`` significant bits using Veltkamp splitting.

    Unlike a logarithm, this is exact, so a larger value never falls into a lower band.
    """
    clamped = clamp(value, -1e290, 1e290)
    scaled = clamped * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def _interpolate(position: Column) -> Column:
    """Return an aggregate that interpolates between the two selected values around ``position``."""
    lower, upper = (
        F.max(F.when(F.col("_before") <= index, F.col("_band")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)
