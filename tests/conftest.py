from __future__ import annotations

import os
from pathlib import Path

import pytest

from keytally.operators.skew import PIECE_ROWS_CONFIG_KEY
from keytally.session import build_session
from keytally.streaming.application import Application
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from UTC, with a DST transition within the test data, to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Otherwise each of the many small state stores preallocates megabytes of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # The inputs are tiny, so JIT optimisation would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
    }
    session = build_session("keytally tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case input tables to a temporary directory and return its path."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def app(spark, tmp_path):
    """Yield an application with only two state store partitions, since opening a store dominates test time."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield Application(spark, str(tmp_path / "state"))
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def small_pieces(spark):
    """Lower the skew threshold so that small inputs exercise hot-key splitting."""
    spark.conf.set(PIECE_ROWS_CONFIG_KEY, "2")
    yield
    spark.conf.unset(PIECE_ROWS_CONFIG_KEY)
