import contextlib
import os
from pathlib import Path

import pytest

from caskwork.operators.sizing import BLOCK_ROWS_SETTING, SKEWED_KEY_ROWS_SETTING
from caskwork.schemas import TABLE_SCHEMAS
from caskwork.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import this package from their cwd.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session with tiny block and skew thresholds and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 3)
    session.conf.set(SKEWED_KEY_ROWS_SETTING, 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
