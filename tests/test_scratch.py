"""Tests that intermediate results are written to storage shared by all executors."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from stormledger.errors import StormledgerError
from stormledger.session import run_concurrently
from stormledger.storage.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    get_checkpoint_folder,
    materialize,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        folder in file for file in materialized_df.inputFiles()
    )


def test_freeing_scratch_space_deletes_only_its_own_data(spark):
    before_df = materialize(spark.range(1))
    scratch = ScratchSpace(spark)
    with scratch.in_use():
        run_concurrently(spark, *[lambda: materialize(spark.range(2))] * 2)
    after_df = materialize(spark.range(3))
    assert len(scratch.folder.children()) == 2
    scratch.free()
    assert not scratch.folder.exists() and (before_df.count(), after_df.count()) == (
        1,
        3,
    )


def test_cluster_uses_configured_checkpoint_folder():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///checkpoints"})
    get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_cluster_does_not_fall_back_to_local_checkpoint_folder():
    with pytest.raises(StormledgerError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(mock_cluster_session({}))
