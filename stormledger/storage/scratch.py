"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stormledger.errors import StormledgerError
from stormledger.storage.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let a file written by one task be read in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_active_scratch_space: ContextVar[SharedPath | None] = ContextVar(
    "scratch_space", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None and not context.master.startswith("local"):
            raise StormledgerError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="stormledger-"))
    return context.getCheckpointDir()


class ScratchSpace:
    """A directory for intermediate results that can be deleted before the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        parent = SharedPath(spark, get_checkpoint_folder(spark))
        self.folder, self._remove = parent.make_temporary_folder()

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Make this the active scratch space within the ``with`` block."""
        token = _active_scratch_space.set(self.folder)
        try:
            yield
        finally:
            _active_scratch_space.reset(token)

    def free(self) -> None:
        """Delete the scratch space. DataFrames materialized in it can no longer be read."""
        self._remove()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new shared path, deleted with the active scratch space or on application exit."""
    active_folder = _active_scratch_space.get()
    return str(
        ScratchSpace(spark).folder
        if active_folder is None
        else active_folder / uuid4().hex
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame eagerly and truncate its lineage, for results read several times.

    The result is stored as Parquet, so downstream steps benefit from column pruning and Spark
    plans joins using its actual size.
    """
    spark = df.sparkSession
    location = f"{new_scratch_folder(spark)}/rows"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
