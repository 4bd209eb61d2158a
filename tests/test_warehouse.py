"""Tests for warehouse loads, rebuilds and merges, including the state after failures and reruns."""

from __future__ import annotations

from pathlib import Path

import pytest

from stormledger.errors import ConstraintError, LayoutError, WarehouseError
from stormledger.model.access import StoredModel
from stormledger.plans import load_outages, rebuild
from stormledger.plans.load_weather import stage_station_hours
from stormledger.plans.merge import merge_delivery
from stormledger.plans.publish import publish_duty_dashboard, publish_overview_panels
from stormledger.sources.outage_files import CALLS, INTERRUPTIONS
from stormledger.storage.files import SharedPath
from stormledger.study import Study
from stormledger.warehouse import tables
from stormledger.warehouse.constraints import require_constraints
from stormledger.warehouse.store import Warehouse
from tests.support import deliveries as build
from tests.support.plain_sql import assert_matches_definition
from tests.support.rows import assert_same_rows, collect_sorted_rows


def list_data_files(warehouse: Warehouse, pattern: str) -> set[Path]:
    files = set(Path(str(warehouse.folder)).glob(f"{pattern}/**/*.parquet"))
    assert files
    return files


def make_raw_dataframes(spark, calls=(), interruptions=()) -> dict:
    return {
        CALLS: [spark.createDataFrame(build.make_arrow_table("service_calls", calls))],
        INTERRUPTIONS: [
            spark.createDataFrame(
                build.make_arrow_table("interruptions", interruptions)
            )
        ],
    }


def test_build_without_small_input_optimizations_matches_default_build(
    spark, messy, messy_warehouse, at_scale, tmp_path, caplog
):
    rebuild.run_warehouse_end_to_end(spark, messy, str(tmp_path))
    actual = Warehouse.open(spark, str(tmp_path))
    expected = Warehouse.open(spark, messy_warehouse)
    for table in (*tables.STAGING_TABLES, *tables.MODEL_BY_TABLE):
        assert_same_rows(actual.read(table), expected.read(table))
    station_days, unmeasured_days, _ = actual.read(tables.WEATHER_REPORT).first()
    assert f"Of {station_days} station-days, {unmeasured_days} (" in caplog.text


def test_interruptions_with_null_order_no_are_quarantined(warehouse):
    null_order_df = warehouse.read(tables.STAGING_INTERRUPTIONS).filter(
        "order_no IS NULL"
    )
    assert not null_order_df.isEmpty()
    assert_same_rows(
        warehouse.read(tables.QUARANTINE_INTERRUPTIONS).drop("reason"), null_order_df
    )


def test_load_overwrites_only_target_year_partitions_even_with_no_rows(
    spark, warehouse
):
    other_year_files = list_data_files(warehouse, "staging_calls/file_year=202[!23]")
    raw_dfs = make_raw_dataframes(
        spark, [build.make_call("new"), build.make_call("stray", file_year=2021)]
    )
    load_outages.store_outage_files(warehouse, raw_dfs, [2022, 2023])

    replaced_df = warehouse.read(tables.STAGING_CALLS, [2022, 2023])
    assert collect_sorted_rows(replaced_df, "file_year", "occurrence_no") == [
        (2023, "new")
    ]
    assert (
        list_data_files(warehouse, "staging_calls/file_year=202[!23]")
        == other_year_files
    )


def test_failed_load_preserves_existing_year_partition(spark, warehouse):
    files_before = list_data_files(warehouse, "staging_*")
    raw_dfs = make_raw_dataframes(spark, [build.make_call("new")])
    raw_dfs[INTERRUPTIONS] = raw_dfs[CALLS]
    with pytest.raises(LayoutError):
        load_outages.store_outage_files(warehouse, raw_dfs, [2023])

    failing_df = warehouse.read(tables.STAGING_CALLS).selectExpr(
        "* EXCEPT (vehicle)", "string(raise_error('disk lost')) AS vehicle"
    )
    with pytest.raises(Exception, match="disk lost"):
        warehouse.replace_years(tables.STAGING_CALLS, failing_df, [2023])
    assert list_data_files(warehouse, "staging_*") == files_before


def test_create_rejects_non_warehouse_folder_and_mismatched_study(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(WarehouseError, match="neither empty nor a warehouse"):
        Warehouse.create(spark, str(tmp_path))
    Warehouse.create(spark, str(tmp_path / "new"))
    with pytest.raises(WarehouseError, match="another study"):
        Warehouse.create(spark, str(tmp_path / "new"), Study(utility="BAHIA"))


def test_open_rejects_schema_mismatch(spark, tmp_path):
    Warehouse.create(spark, str(tmp_path))
    schemas_path = SharedPath(spark, str(tmp_path)) / "_schemas.json"
    schemas_path.write_text(
        schemas_path.read_text().replace("total_consumers", "consumer_count")
    )
    with pytest.raises(
        WarehouseError, match="network_set was created with other columns"
    ):
        Warehouse.open(spark, str(tmp_path))


@pytest.mark.parametrize(
    "table", [tables.CAUSE, tables.OCCURRENCE, tables.INTERRUPTION]
)
def test_stored_ids_are_unique(warehouse, table):
    ids = collect_sorted_rows(warehouse.read(table), f"{table.name}_id")
    assert (None,) not in ids and len(set(ids)) == len(ids) > 1


def test_constraints_detect_duplicate_keys_and_foreign_key_violations(warehouse):
    model_tables = (*tables.WEATHER_MODEL_TABLES, tables.MUNICIPALITY_POINT)
    table_dfs = {table: warehouse.read(table) for table in model_tables}
    daily_df = table_dfs[tables.DAILY_WEATHER]
    table_dfs[tables.DAILY_WEATHER] = daily_df.union(daily_df.limit(1))
    table_dfs[tables.STATION] = table_dfs[tables.STATION].filter("file_year <> 2021")
    duplicate_key_pattern = r"daily_weather\(.*\): 1 repeated, 0 missing"
    missing_key_pattern = r"station\(.*\): 0 repeated, [1-9] missing"
    with pytest.raises(
        ConstraintError, match=f"{duplicate_key_pattern}; {missing_key_pattern}$"
    ):
        require_constraints(table_dfs)


def test_reading_model_before_first_build_raises(spark):
    with pytest.raises(WarehouseError, match="awaits its first build"):
        StoredModel(Warehouse.create(spark)).occurrences()


class TestMerge:
    ON_TIME = {
        "service_calls": [
            build.make_call("1"),
            build.make_call("3"),
            build.make_call("4", file_year=2021),
        ],
        "interruptions": [
            *map(build.interruption, ["1_a", "2_a", "2_b", "3_a"]),
            build.interruption("4_a", file_year=2021, set_code="S", set_name="latest"),
            build.interruption(None, file_year=2021),
        ],
    }
    LATE = {
        "service_calls": [
            build.make_call("1", started_at=build.NOON.replace(hour=8)),
            build.make_call("2"),
            build.make_call("3"),
        ],
        "interruptions": [
            build.interruption("5_a", file_year=2024, set_code="N", cause_text="n"),
            build.interruption(
                None, set_code="S", started_at=build.NOON.replace(hour=8)
            ),
        ],
    }

    @pytest.fixture
    def built(self, spark, tmp_path) -> Warehouse:
        folder = build.write_delivery(tmp_path / "raw", **self.ON_TIME)
        rebuild.rebuild_outage_model(spark, folder, str(tmp_path / "warehouse"))
        return Warehouse.open(spark, str(tmp_path / "warehouse"))

    def merge(self, warehouse: Warehouse, delivery_name: str = "june"):
        return merge_delivery(
            warehouse,
            delivery_name,
            make_raw_dataframes(warehouse.spark, *self.LATE.values()),
        )

    def assert_equals_full_rebuild(self, warehouse: Warehouse, tmp_path) -> None:
        combined_folder = build.write_delivery(tmp_path / "raw", **self.LATE)
        assert_matches_definition(
            StoredModel(warehouse).occurrences(), combined_folder, "occurrence_fact"
        )
        interruptions_df = warehouse.read(tables.INTERRUPTION).drop("interruption_id")
        assert_matches_definition(
            interruptions_df, combined_folder, "interruption_fact"
        )
        assert_matches_definition(
            StoredModel(warehouse).staged_calls, combined_folder, "staged_calls"
        )
        network_sets_df = StoredModel(warehouse).network_sets
        causes_df = StoredModel(warehouse).causes
        assert_matches_definition(
            network_sets_df, combined_folder, "network_set_dimension"
        )
        assert_matches_definition(
            causes_df.drop("cause_id"), combined_folder, "distinct_causes"
        )
        quarantine_df = warehouse.read(tables.QUARANTINE_INTERRUPTIONS)
        assert collect_sorted_rows(quarantine_df, "file_year") == [(2021,), (2023,)]

    def test_delivery_with_same_name_is_replaced_only_within_its_year(
        self, spark, built
    ):
        def merge_call(occurrence_no: str, year: int) -> list[tuple]:
            merge_delivery(
                built,
                "june",
                make_raw_dataframes(
                    spark, [build.make_call(occurrence_no, file_year=year)]
                ),
            )
            return collect_sorted_rows(
                built.read(tables.INTERRUPTION).filter("NOT matched"), "order_no"
            )

        assert merge_call("2", 2023) == []
        assert merge_call("9", 2024) == []
        assert merge_call("8", 2023) == [("2_a",), ("2_b",)]
        merged_df = built.read_delivery(tables.STAGING_CALLS, "june")
        assert collect_sorted_rows(merged_df, "occurrence_no") == [("8",), ("9",)]

    def test_stale_model_allows_reads_but_rejects_merges(
        self, spark, warehouse, caplog
    ):
        count_before = StoredModel(warehouse).occurrences().count()
        load_outages.store_outage_files(warehouse, make_raw_dataframes(spark), [2023])
        assert StoredModel(warehouse).occurrences().count() == count_before
        assert "does not show the latest load" in caplog.text
        with pytest.raises(WarehouseError, match="awaits its rebuild after a load"):
            self.merge(warehouse)
