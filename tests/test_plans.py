"""Tests for physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from stormledger.catalog import get_read_only_queries
from stormledger.model.access import open_model
from stormledger.reports.dashboard import duty_dashboard

QUERIES = get_read_only_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name: str, folder: str) -> str:
        QUERIES[name](spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["weather_hotspot_months", "cause_seasonal_index"])
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, sample, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", plan_of(name, sample)
    )


def test_raw_file_report_prunes_unused_columns(plan_of, sample):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("monthly_call_volume", sample)
    )
    assert [len(schema.split(",")) for schema in schemas] == [3, 3]


def test_warehouse_report_prunes_partial_year_partition(plan_of, sample_warehouse):
    plan = plan_of("monthly_call_volume", sample_warehouse)
    assert re.search(r"PartitionFilters: .*file_year#\d+ <= 2025", plan)


def test_top_n_report_pushes_filter_down_to_calls_scan(plan_of, sample):
    plan = plan_of("largest_critical_interruptions", sample)
    assert re.search(r"PushedFilters: .*In\(num_ocorrencia", plan)


def test_salted_join_preserves_column_pruning(plan_of, sample, at_scale):
    plan = plan_of("dashboard_occurrence_counts", sample)
    schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert "_salt" in plan and not re.search("mda_|fato_gerador|num_veiculo", schemas)


def test_derived_fact_prunes_columns_unused_by_report(plan_of, sample):
    schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of("top_municipalities", sample))
    )
    assert "cod_ibge" in schemas and not re.search("mda_|fato_gerador|conj_", schemas)


@pytest.mark.parametrize("name", ["build_occurrence_fact", "occurrence_service_times"])
def test_calls_and_interruptions_are_each_shuffled_once(plan_of, sample, name):
    assert (
        len(
            re.findall(
                r"hashpartitioning\((occurrence|order)_no", plan_of(name, sample)
            )
        )
        == 2
    )


def test_first_call_selection_uses_partial_aggregation(plan_of, sample):
    assert "partial_min(struct" in plan_of("first_call_per_occurrence", sample)


def test_dashboard_counts_use_hash_aggregation(
    spark, messy_warehouse, at_scale, capsys
):
    duty_dashboard(open_model(spark, messy_warehouse)).explain()
    aggregate_operators = re.findall(
        r"(\w+Aggregate)\(.*partial_count\(1\)", capsys.readouterr().out
    )
    assert set(aggregate_operators) == {"HashAggregate"}
