"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from yardcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_edge_case_dataset(
        tiny_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def skewed_dir(awkward_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_skewed_dataset(awkward_dir, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_empty_dataset(tiny_dir, tmp_path_factory.mktemp("empty"))
