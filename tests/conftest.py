"""Shared Spark session and the datasets that every query is tested against.

`TEST_DATA_DIR` is the directory containing sf0.001, sf0.01 and sf0.1. `TEST_TABLES` is a comma-separated list of
datasets to use: any of its subdirectories, or the two generated datasets, `awkward` and `empty`.
"""

import os
from pathlib import Path

import pytest

from frayscan.session import create_session
from frayscan.sources.endpoints import Files
from tests.support import awkward
from tests.support.datasets import Dataset


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, and small tables must still span several partitions.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.log.level": "OFF",
            # On a local disk, the default manager spawns several processes per checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(sample, tmp_path_factory):
    return Dataset(
        awkward.write_tables(tmp_path_factory.mktemp("awkward"), like=sample)
    )


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "sf0.01,awkward").split(",")
)
def data(request, data_root, sample, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    if request.param == "empty":
        return Dataset(
            awkward.write_tables(
                tmp_path_factory.mktemp("empty"), like=sample, empty=True
            )
        )
    return sample if request.param == "sf0.01" else Dataset(data_root / request.param)


@pytest.fixture
def out(tmp_path):
    return Files(str(tmp_path))
