"""Shared pytest fixtures."""

import os

import pytest

from ebbtide.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The directory of the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory with a few handwritten rows covering the edge cases of every rule."""
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory of empty tables."""
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})
