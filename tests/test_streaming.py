"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from datetime import date
from functools import partial
from random import Random

import pytest

from stormledger.storage.files import SharedPath
from stormledger.streaming import runner
from stormledger.streaming.calls import stream_first_calls, stream_hourly_call_load
from stormledger.streaming.matching import (
    LINKED_INTERRUPTION,
    stream_interruption_matching,
)
from stormledger.streaming.upserts import UpsertTable
from stormledger.streaming.weather import stream_daily_weather
from stormledger.warehouse.store import Warehouse
from stormledger.warehouse.tables import Table
from tests.support import deliveries as build
from tests.support.rows import make_df, collect_sorted_rows

COUNTS_TABLE = Table("counts", {"key": "string", "n": "int"}, keys=(("key",),))


@pytest.mark.parametrize("compact_after", [1, 20])
def test_late_call_relinks_only_matching_interruptions(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(
        runner, "UpsertTable", partial(UpsertTable, compact_after=compact_after)
    )
    warehouse = Warehouse.create(spark, str(tmp_path / "warehouse"))
    interruptions = list(map(build.interruption, ["1_a", "2_a", "2_b", "3_a"]))
    folder = build.write_delivery(
        tmp_path / "raw",
        service_calls=[build.make_call("1")],
        interruptions=interruptions,
    )
    stream_interruption_matching(spark, folder, str(warehouse.folder))

    build.write_delivery(
        tmp_path / "raw", service_calls=[build.make_call("1"), build.make_call("2")]
    )
    linked_df = stream_interruption_matching(spark, folder, str(warehouse.folder))
    assert collect_sorted_rows(linked_df, "occurrence_key") == list(
        zip(["1_2023", *["2_2023"] * 2, "3_a_2023"])
    )
    upsert_table = runner.get_stream_table(
        warehouse, "interruption_matching", LINKED_INTERRUPTION
    )
    assert collect_sorted_rows(upsert_table.latest_changes(), "order_no") == [
        ("2_a",),
        ("2_b",),
    ]


def test_late_header_line_reassigns_daily_weather_to_new_station(spark, tmp_path):
    header = build.make_station_header("EARLY")
    lines = [
        *header[1:8],
        "CODIGO (WMO):;LATE",
        header[8],
        build.make_reading_line("2023/05/10", rain="2"),
    ]
    rows = build.make_station_file_rows("_PE_", 2023, lines)
    correction = rows.pop(7)
    warehouse_folder = str(tmp_path / "warehouse")

    for batch_rows, expected_station in [(rows, "EARLY"), ([correction], "LATE")]:
        folder = build.write_delivery(tmp_path / "raw", station_lines=batch_rows)
        daily_weather_df = stream_daily_weather(spark, folder, warehouse_folder)
        assert collect_sorted_rows(daily_weather_df, "station_code", "rain_mm") == [
            (expected_station, 2)
        ]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, SharedPath(spark, str(tmp_path)), COUNTS_TABLE, compact_after=2
    )
    assert collect_sorted_rows(upsert_table.read()) == []
    current_state = {}
    for batch_id in range(6):
        previous_state = dict(current_state)
        changes = {None: batch_id, f"key{batch_id % 4}": batch_id}
        current_state |= changes
        for _ in range(2):
            upsert_table.upsert(
                make_df(spark, COUNTS_TABLE.schema, changes.items()), batch_id
            )
        assert dict(collect_sorted_rows(upsert_table.read())) == current_state
        assert (
            dict(collect_sorted_rows(upsert_table.read(before=batch_id)))
            == previous_state
        )
    assert len(list(tmp_path.glob("counts/changes/slot=*"))) <= 4


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    upsert_table = UpsertTable(spark, SharedPath(spark, str(tmp_path)), COUNTS_TABLE)
    upsert_table.upsert(make_df(spark, COUNTS_TABLE.schema, [("a", 1)]), 0)
    uncommitted_df = make_df(spark, COUNTS_TABLE.schema, [("a", 2)])
    uncommitted_df.write.parquet(str(tmp_path / "counts/changes/slot=1/part=p"))
    (tmp_path / "counts/_contents-0.json").write_text('{"batch_id": 1, "bat')
    assert collect_sorted_rows(upsert_table.read()) == [("a", 1)]
    upsert_table.upsert(make_df(spark, COUNTS_TABLE.schema, [("b", 3)]), 1)
    assert collect_sorted_rows(upsert_table.read()) == [("a", 1), ("b", 3)]


def test_unchanged_month_partitions_are_not_read_or_rewritten(spark, tmp_path):
    table = Table(
        "days", {"day": "date", "n": "int"}, keys=(("day",),), partitions=("day",)
    )
    upsert_table = UpsertTable(
        spark, SharedPath(spark, str(tmp_path)), table, compact_after=1
    )
    january, may = date(2023, 1, 1), date(2023, 5, 1)
    upsert_table.upsert(make_df(spark, table.schema, [(january, 0), (may, 0)]), 0)
    upsert_table.upsert(make_df(spark, table.schema), 1)
    compacted_files = set(tmp_path.glob("days/base/*202301/*/*.parquet"))
    for batch_id in (2, 3, 4):
        upsert_table.upsert(make_df(spark, table.schema, [(may, batch_id)]), batch_id)

    assert (
        compacted_files
        and set(tmp_path.glob("days/base/*202301/*/*.parquet")) == compacted_files
    )
    matching_df = upsert_table.read_matching(make_df(spark, "day date", [(may,)]))
    assert all("202305" in file for file in matching_df.inputFiles())
    assert collect_sorted_rows(matching_df) == [(may, 4)]
    assert collect_sorted_rows(upsert_table.read()) == [(january, 0), (may, 4)]
