import os
from pathlib import Path

import pytest

from tenderlake.operators.hot_groups import MAX_GROUP_ROWS_SETTING
from tenderlake.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tenderlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return made_up.write_export(
        tmp_path_factory.mktemp("dirty"), made_up.generate_dirty_staging()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that simulates large data with a low skew threshold and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "12")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
