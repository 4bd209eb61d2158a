"""Invariants on report totals that must hold for any input data."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.plans.rebuild import count_table_rows
from stormledger.reports import cause_tree, geography, quality, seasonality, severity
from stormledger.warehouse.store import Warehouse
from tests.support.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def stored_rows(spark, messy_warehouse) -> dict[str, int]:
    return dict(
        collect_sorted_rows(count_table_rows(Warehouse.open(spark, messy_warehouse)))
    )


def total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]


def test_interruption_counts_reconcile_with_stored_tables(
    spark, messy_warehouse, stored_rows
):
    yearly_rows = quality.interruption_match_rate(spark, messy_warehouse).collect()
    retained_count = sum(row.matched + row.surrogates for row in yearly_rows)
    dropped_count = sum(
        row.without_order_no + row.repeats_removed for row in yearly_rows
    )
    occurrence_count = sum(
        row.matched_occurrences + row.surrogates for row in yearly_rows
    )
    assert retained_count == stored_rows["interruption"]
    assert retained_count + dropped_count == stored_rows["staging_interruptions"]
    assert occurrence_count == stored_rows["occurrence"]


@pytest.mark.parametrize(
    ("report", "column", "table"),
    [
        (geography.dashboard_occurrence_counts, "occurrences", "occurrence"),
        (seasonality.interruptions_by_hour, "interruptions", "interruption"),
        (severity.severity_summary, "events", "staging_interruptions"),
    ],
)
def test_report_total_matches_table_row_count(
    spark, messy_warehouse, stored_rows, report, column, table
):
    assert total(report(spark, messy_warehouse), column) == stored_rows[table]


def test_mean_seasonal_index_is_one_per_cause(spark, messy_warehouse):
    indices_df = cause_tree.cause_seasonal_index(spark, messy_warehouse)
    means_df = indices_df.groupBy("dataset", "rank_no").agg(
        F.avg("seasonal_index").alias("mean")
    )
    assert collect_sorted_rows(means_df, "mean") == [(pytest.approx(1),)] * 12
