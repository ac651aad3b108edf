from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from seismicspark.session import CHECKPOINT_DIR, build_session
from tests.awkward_data import write_edge_case_folder
from tests.support import tiny_size_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from UTC, so every test also checks time zone independence."""
    session = build_session(
        "local[4]",
        {
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with tiny_size_limits(spark):
        yield
