from __future__ import annotations

import os
from pathlib import Path

import pytest

from leadlake import WarehouseStore, build_session
from leadlake.operators.joins import ROWS_PER_SALT_BUCKET_SETTING
from leadlake.session import MAX_BROADCAST_ROWS_SETTING
from leadlake.sources.exports import ExportFolder

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--snapshots",
        default="sf0.01,hostile,empty",
        help="what to check the queries on: hostile, empty, or folders under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        snapshot_names = metafunc.config.getoption("--snapshots").split(",")
        metafunc.parametrize("folder", snapshot_names, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow two attempts per task so failures are retried, as they would be on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Use low thresholds so small test tables exercise the large-table code paths.
            ROWS_PER_SALT_BUCKET_SETTING: "25",
            MAX_BROADCAST_ROWS_SETTING: "100",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def exports(spark, tmp_path) -> ExportFolder:
    return ExportFolder(spark, str(tmp_path / "exports"))


@pytest.fixture
def store(spark, tmp_path) -> WarehouseStore:
    return WarehouseStore(spark, str(tmp_path / "warehouse"))
