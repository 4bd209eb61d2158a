"""Upsert streaming micro-batches into a Parquet table."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators.frames import create_literal_df, union_all
from stormledger.operators.joins import join_null_safe
from stormledger.session import cached
from stormledger.storage.files import SharedPath
from stormledger.warehouse.tables import Table

COMPACT_AFTER_BATCHES = 20

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Snapshot:
    """Manifest of the folders that make up a table after a committed batch.

    ``sides`` maps each partition to the base folder (0 or 1) it was last compacted into.
    ``changes`` lists the change slots written since, oldest first, with their partitions.
    """

    batch_id: int = -1
    batches: int = 0
    sides: dict[str, int] = field(default_factory=dict)
    changes: list[tuple[int, list[str]]] = field(default_factory=list)

    @property
    def changed(self) -> set[str]:
        return {partition for _, partitions in self.changes for partition in partitions}


class UpsertTable:
    """A merge-on-read table: batches write only changed rows; reads return the latest row per key.

    It is partitioned by the table's ``partitions``, which must be key columns; dates and
    timestamps are partitioned by month. Changed partitions are compacted periodically, each into
    the inactive one of its two base folders. Live data is never overwritten, so an interrupted
    batch is invisible to readers and safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: SharedPath,
        table: Table,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ) -> None:
        self.table = table
        self._spark = spark
        self._folder = folder / table.name
        self._key = list(table.keys[0])
        self._compact_after = compact_after

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of the start of the latest batch, ``before``."""
        snapshot = self._contents(before)
        return self._current(snapshot, snapshot.changed.union(snapshot.sides))

    def read_matching(
        self,
        keys: DataFrame,
        before: int | None = None,
        narrow: Transform | None = None,
    ) -> DataFrame:
        """Like ``read``, but return only rows that match ``keys`` on the key columns it contains.

        Partitions that cannot contain a match are pruned. ``narrow`` replaces the default semi
        join with a custom filter, which must also use only key columns.
        """
        snapshot = self._contents(before)

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            return join_null_safe(stored_df, keys.distinct(), keys.columns, "left_semi")

        partitions = self._partitions_for(keys, snapshot.changed.union(snapshot.sides))
        return self._current(snapshot, partitions, narrow or filter_by_keys)

    def latest_changes(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        latest = _Snapshot(changes=self._contents().changes[-1:])
        return self._current(latest, latest.changed)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and changed rows (at most one per key) unless already committed."""
        snapshot = self._contents()
        if snapshot.batch_id >= batch_id:
            return
        sides, pending = snapshot.sides, snapshot.changes
        # Use the lowest free slot. The previous snapshot's slots stay reserved for its readers.
        used_slots = {slot for snap in self._history() for slot, _ in snap.changes}
        slot = min(set(range(len(used_slots) + 1)) - used_slots)
        if len(pending) >= self._compact_after:
            sides, pending = self._compact(snapshot), []

        folder = self._folder / "changes" / f"slot={slot}"
        self._overwrite(folder, self.table.conform(changes_df), "static")
        written = [
            child.name.removeprefix("part=") for child in folder.children("part=")
        ]
        new_snapshot = _Snapshot(
            batch_id, snapshot.batches + 1, sides, [*pending, (slot, written)]
        )
        self._contents_file(new_snapshot.batches % 2).write_text(
            json.dumps(asdict(new_snapshot))
        )

    def merge(self, batch_df: DataFrame, batch_id: int, combine: Transform) -> None:
        """Apply ``combine`` to a batch (one row per key) and matching stored rows, then upsert."""
        if not self._contents().batches:
            self.upsert(batch_df, batch_id)
            return
        with cached(batch_df):
            existing_df = self.read_matching(
                batch_df.select(*self._key), before=batch_id
            )
            self.upsert(combine(batch_df.unionByName(existing_df)), batch_id)

    def _compact(self, snapshot: _Snapshot) -> dict[str, int]:
        """Compact the changed partitions and return the active base folder of every partition."""
        new_sides = {name: 1 - snapshot.sides.get(name, 1) for name in snapshot.changed}
        on_side_1 = self._partition().isin(
            [name for name, side in new_sides.items() if side]
        )
        df = self._current(snapshot, new_sides).withColumn(
            "side", on_side_1.cast("int")
        )
        self._overwrite(self._folder / "base", df, "dynamic", "side")
        return snapshot.sides | new_sides

    def _contents(self, before: int | None = None) -> _Snapshot:
        snapshots = (
            snap for snap in self._history() if before is None or snap.batch_id < before
        )
        return max(snapshots, key=lambda snap: snap.batches, default=_Snapshot())

    def _history(self) -> list[_Snapshot]:
        """Load the snapshots of the last two batches, skipping partially written files."""
        history = []
        for file in filter(SharedPath.exists, map(self._contents_file, (0, 1))):
            with suppress(json.JSONDecodeError):
                history.append(_Snapshot(**json.loads(file.read_text())))
        return history

    def _contents_file(self, index: int) -> SharedPath:
        return self._folder / f"_contents-{index}.json"

    def _partition_value(self, column: str) -> Column:
        if self.table.columns[column] == "int":
            return F.col(column).cast("string")
        return (100 * F.year(column) + F.month(column)).cast("string")

    def _partition(self) -> Column:
        return F.concat_ws(
            "_", F.lit("p"), *map(self._partition_value, self.table.partitions)
        )

    def _partitions_for(self, keys: DataFrame, stored: set[str]) -> set[str]:
        """Return partitions matching ``keys``. They are calendar-based, so the collect is small."""
        indexed_columns = enumerate(self.table.partitions, 1)
        columns = {
            index: column for index, column in indexed_columns if column in keys.columns
        }
        if not stored or not columns:
            return stored
        values_df = keys.select(
            *map(self._partition_value, columns.values())
        ).distinct()
        requested = set(map(tuple, values_df.collect()))
        return {
            name
            for name in stored
            if tuple(name.split("_")[i] for i in columns) in requested
        }

    def _current(
        self,
        snapshot: _Snapshot,
        partitions: Collection[str],
        narrow: Transform | None = None,
    ) -> DataFrame:
        sides = {
            name: side for name, side in snapshot.sides.items() if name in partitions
        }
        changes = [(slot, name) for slot, names in snapshot.changes for name in names]
        changes = [(slot, name) for slot, name in changes if name in partitions]
        slots = list(dict.fromkeys(slot for slot, _ in changes))
        layers = []
        if sides:
            base_df = self._scan(
                "base", [f"part={name}/side={side}" for name, side in sides.items()]
            )
            layers.append(
                base_df.select(*self.table.columns, F.lit(0).alias("recency"))
            )
        if changes:
            changes_df = self._scan(
                "changes", [f"slot={slot}/part={name}" for slot, name in changes]
            )
            recency = F.array_position(F.lit(slots), F.col("slot")).alias("recency")
            layers.append(changes_df.select(*self.table.columns, recency))
        if not layers:
            return create_literal_df(self._spark, self.table.schema)

        versions_df = narrow(union_all(layers)) if narrow else union_all(layers)
        if len(slots) + bool(sides) == 1:
            return versions_df.select(*self.table.columns)
        latest = F.max_by(F.struct(*self.table.columns), "recency")
        return (
            versions_df.groupBy(*self._key)
            .agg(latest.alias("latest"))
            .select("latest.*")
        )

    def _scan(self, layer: str, folders: list[str]) -> DataFrame:
        root = self._folder / layer
        reader = self._spark.read.schema(self.table.schema).option(
            "basePath", str(root)
        )
        return reader.parquet(*(str(root / folder) for folder in folders))

    def _overwrite(
        self, folder: SharedPath, df: DataFrame, mode: str, *subpartitions: str
    ) -> None:
        writer = df.withColumn("part", self._partition()).write.partitionBy(
            "part", *subpartitions
        )
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            str(folder)
        )
