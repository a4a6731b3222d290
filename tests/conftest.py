"""Shared fixtures: a local SparkSession and the study data directories."""

import os

import pytest

from proteotally.session import build_session
from tests.awkward_study import write_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_study_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_study() -> str:
    return _get_study_path("sf0.001")


@pytest.fixture(scope="session")
def medium_study() -> str:
    return _get_study_path("sf0.01")


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory) -> str:
    return write_study(tmp_path_factory.mktemp("empty"))
