"""Incremental merge of a late delivery into the stored fact tables.

Late rows only affect occurrences with the same occurrence number. The delivery is first written to
staging; the affected occurrences are then recomputed from staging and upserted. The dimensions are
extended with the delivery's values, and other year partitions are not rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.errors import WarehouseError
from stormledger.model import dimensions, facts
from stormledger.operators.frames import union_all
from stormledger.operators.joins import join_lookup
from stormledger.plans.load_outages import OutageFiles, build_staging_rows
from stormledger.session import run_concurrently
from stormledger.sources.outage_files import DATASETS
from stormledger.storage.scratch import materialize
from stormledger.study import Years, collect_years
from stormledger.warehouse import tables
from stormledger.warehouse.constraints import require_constraints
from stormledger.warehouse.store import MAIN_DELIVERY, Warehouse

_CHANGE_REPORT_COLUMNS = (
    "occurrence_key",
    "change_type",
    "is_surrogate",
    "municipality_code",
    "set_code",
    "started_at",
)


def merge_delivery(
    warehouse: Warehouse, delivery: str, files: OutageFiles, years: Years = None
) -> DataFrame:
    """Merge ``files`` under the name ``delivery``, producing the same model as a full rebuild.

    Returns every occurrence stored before or after the merge, with its ``change_type``: inserted,
    updated, deleted or unchanged. ``years`` defaults to the years for which the files have rows.

    A dataset's existing rows for this delivery are overwritten in ``years`` and kept in all others.
    Overwritten years are fully recomputed, as are years left partially written by an aborted merge.
    """
    if delivery == MAIN_DELIVERY or not re.fullmatch(
        r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery
    ):
        raise WarehouseError(f"{delivery!r} cannot name a late delivery")
    change_name = f"merge of {delivery}"
    is_retry = warehouse.unfinished_change(tables.OUTAGE) == change_name
    if not is_retry:
        warehouse.require_ready(tables.OUTAGE)
    staged_dfs = build_staging_rows(warehouse, files)
    if years is None:
        raw_dfs = (raw_df for dataset_dfs in files.values() for raw_df in dataset_dfs)
        years = collect_years(
            union_all(raw_df.select("file_year") for raw_df in raw_dfs)
        )
    write_tasks = [
        partial(warehouse.replace_delivery, dataset.table, df, delivery, years)
        for dataset, df in staged_dfs.items()
    ]

    with warehouse.changing(tables.OUTAGE, change_name):
        is_append_only = not is_retry and _get_delivery_years(
            warehouse, delivery
        ).isdisjoint(years)
        run_concurrently(warehouse.spark, *write_tasks)
        delivery_years = _get_delivery_years(warehouse, delivery)
        years = delivery_years if is_retry else delivery_years.intersection(years)
        affected_keys = (
            _get_delivery_occurrence_numbers(warehouse, delivery, years)
            if is_append_only
            else None
        )
        changes, *_ = run_concurrently(
            warehouse.spark,
            lambda: _upsert_facts(_MergeScope(warehouse, years, affected_keys)),
            lambda: _update_dimensions(
                warehouse, delivery if is_append_only else None, years
            ),
            lambda: _update_quarantine(warehouse, years),
        )
        require_constraints(
            {
                table: warehouse.read(table, years if table.partitions else None)
                for table in tables.OUTAGE_MODEL_TABLES
            }
        )

    unaffected = warehouse.read(tables.OCCURRENCE).join(
        changes, "occurrence_key", "left_anti"
    )
    unchanged = unaffected.withColumn("change_type", F.lit("unchanged"))
    return changes.select(*_CHANGE_REPORT_COLUMNS).unionByName(
        unchanged.select(*_CHANGE_REPORT_COLUMNS)
    )


def compare_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each occurrence in either snapshot with its latest values and ``change_type``."""
    row_struct = F.struct(*tables.OCCURRENCE_COLUMNS)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "deleted")
        .when(F.equal_null("before", "after"), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select("occurrence_key", row_struct.alias("before"))
        .join(
            after.select("occurrence_key", row_struct.alias("after")),
            "occurrence_key",
            "full",
        )
        .select(
            F.coalesce("after", "before").alias("latest"),
            change_type.alias("change_type"),
        )
        .select("latest.*", "change_type")
    )


@dataclass(frozen=True)
class _MergeScope:
    """The rows a merge recomputes: occurrence ``numbers`` in ``years``, or entire years if None."""

    warehouse: Warehouse
    years: Collection[int]
    numbers: DataFrame | None

    def read(self, table: tables.Table) -> DataFrame:
        df = self.warehouse.read(table, self.years)
        if self.numbers is None:
            return df
        return join_lookup(
            _with_occurrence_no(table, df),
            self.numbers,
            facts.OCCURRENCE_KEY_COLUMNS,
            "left_semi",
            spread_by=F.spark_partition_id(),
        ).select(*table.columns)

    def upsert(
        self, table: tables.Table, affected_keys: DataFrame, df: DataFrame
    ) -> None:
        """Replace the stored rows whose key appears in ``affected_keys`` with ``df``."""
        if self.numbers is not None:
            existing = self.warehouse.read(table, self.years)
            df = df.unionByName(
                existing.join(affected_keys, list(table.keys[0]), "left_anti")
            )
        self.warehouse.replace_years(table, df, self.years)


def _get_delivery_years(warehouse: Warehouse, delivery: str) -> set[int]:
    return set().union(
        *(warehouse.years(dataset.table, delivery) for dataset in DATASETS)
    )


def _get_delivery_occurrence_numbers(
    warehouse: Warehouse, delivery: str, years: Years
) -> DataFrame:
    def read_keys(table: tables.Table) -> DataFrame:
        delivery_df = warehouse.read_delivery(table, delivery, years)
        return _with_occurrence_no(table, delivery_df).select(
            *facts.OCCURRENCE_KEY_COLUMNS
        )

    return materialize(
        union_all(read_keys(dataset.table) for dataset in DATASETS).distinct()
    )


def _with_occurrence_no(table: tables.Table, df: DataFrame) -> DataFrame:
    if "occurrence_no" in table.columns:
        return df
    source_column = "order_no" if "order_no" in table.columns else "occurrence_key"
    return df.withColumn("occurrence_no", facts.extract_occurrence_no(source_column))


def _update_dimensions(
    warehouse: Warehouse, appended_delivery: str | None, years: Years
) -> None:
    """Extend the cause and network set dimensions, or rebuild them if rows may have been deleted."""
    if appended_delivery is None:
        staged = warehouse.read(tables.STAGING_INTERRUPTIONS)
        causes = dimensions.build_cause_dimension(staged)
        network_sets = dimensions.network_set_dimension(staged)
    else:
        appended = warehouse.read_delivery(
            tables.STAGING_INTERRUPTIONS, appended_delivery, years
        )
        causes = dimensions.build_cause_dimension(appended).unionByName(
            warehouse.read(tables.CAUSE)
        )
        network_sets = dimensions.network_set_dimension(
            appended, warehouse.read(tables.NETWORK_SET)
        )
        causes = materialize(causes.distinct())
        network_sets = materialize(network_sets)
    warehouse.replace(tables.CAUSE, causes)
    warehouse.replace(tables.NETWORK_SET, network_sets)


def _update_quarantine(warehouse: Warehouse, years: Years) -> None:
    rejected = facts.get_rejected_interruptions(
        warehouse.read(tables.STAGING_INTERRUPTIONS, years)
    )
    warehouse.replace_years(tables.QUARANTINE_INTERRUPTIONS, rejected, years)


def _upsert_facts(scope: _MergeScope) -> DataFrame:
    """Recompute and upsert both fact tables within ``scope`` and return the occurrence changes."""

    def materialize_input(table: tables.Table, columns: Sequence[str]) -> DataFrame:
        return materialize(scope.read(table).select(*columns))

    calls, interruptions = run_concurrently(
        scope.warehouse.spark,
        lambda: materialize_input(tables.STAGING_CALLS, facts.CALL_INPUTS),
        lambda: materialize_input(
            tables.STAGING_INTERRUPTIONS, facts.INTERRUPTION_INPUTS
        ),
    )

    def upsert_interruptions() -> None:
        fact_df = materialize(
            facts.interruption_fact(
                interruptions, facts.get_call_occurrence_keys(calls)
            )
        )
        scope.upsert(tables.INTERRUPTION, fact_df, facts.with_interruption_ids(fact_df))

    def upsert_occurrences() -> DataFrame:
        fact_df = facts.occurrence_fact(
            interruptions, calls, scope.warehouse.read(tables.MUNICIPALITY)
        )
        changes = materialize(
            compare_occurrences(scope.read(tables.OCCURRENCE), fact_df)
        )
        current = changes.filter(F.col("change_type") != "deleted").drop("change_type")
        scope.upsert(tables.OCCURRENCE, changes, facts.with_occurrence_ids(current))
        return changes

    return run_concurrently(
        scope.warehouse.spark, upsert_occurrences, upsert_interruptions
    )[0]
