"""Shared fixtures: a Spark session, sample tables and synthetic deliveries."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from stormledger.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from stormledger.plans.rebuild import run_warehouse_end_to_end
from stormledger.session import default_settings, start_session
from stormledger.warehouse.store import Warehouse
from tests.support.deliveries import write_delivery
from tests.support.messy import generate_messy_tables

# Lower the thresholds so that test data exercises the large-input and hot-key code paths.
LARGE_INPUT_CONF = {SMALL_INPUT_BYTES: "0", HOT_KEY_ROWS: "20"}


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Lisbon",
            # Thousands of small queries run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "4g",
            # Without Hadoop's native library, every checksum file and rename spawns a subprocess.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    with default_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_size(request):
    """Run a test both with and without the small-input optimisations."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample, tmp_path_factory) -> str:
    """Build a shared warehouse from the sample data. Tests must not modify it."""
    folder = str(tmp_path_factory.mktemp("sample_warehouse"))
    run_warehouse_end_to_end(spark, sample, folder)
    return folder


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_delivery(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def messy_warehouse(spark, messy, tmp_path_factory) -> str:
    """Build a shared warehouse from the messy deliveries. Tests must not modify it."""
    folder = str(tmp_path_factory.mktemp("messy_warehouse"))
    run_warehouse_end_to_end(spark, messy, folder)
    return folder


@pytest.fixture
def warehouse(spark, messy_warehouse, tmp_path) -> Warehouse:
    """Return a per-test copy of the messy warehouse that is safe to modify."""
    return Warehouse.open(
        spark, str(shutil.copytree(messy_warehouse, tmp_path / "warehouse"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"))
