import os
from pathlib import Path

import pytest

from deskcast.session import create_session_builder
from tests.dirty_extract import write_dirty_extract
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("tests")
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large UTC offset with daylight saving to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract(data_root) -> str:
    """Return the path to a standard extract that is large enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_extract(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dirty_extract(tmp_path_factory) -> str:
    return write_dirty_extract(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def fixed_plans(spark):
    """Return a session without partition coalescing or auto-broadcast, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session
