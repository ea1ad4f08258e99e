import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from freightlens.operators.ordered import SLICE_ROWS_SETTING
from freightlens.plans.main import SESSION_SETTINGS
from freightlens.workspace import CHECKPOINT_CONFIG_KEY
from tests.datasets import write_edge_case_tables, write_empty_tables


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config(CHECKPOINT_CONFIG_KEY, str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that forces large-table code paths on small inputs."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tiny_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory) -> str:
    return write_empty_tables(tiny_tables, tmp_path_factory.mktemp("empty"))
