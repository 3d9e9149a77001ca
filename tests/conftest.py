import os

import pytest

from tests.messy_shop import write_dirty_dataset
from tillstream.operators.ordered import HOT_KEY_ROWS
from tillstream.session import build_session, overridden
from tillstream.sources.tables import BATCH_BYTES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return write_dirty_dataset(tmp_path_factory.mktemp("messy_shop"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def one_file_per_batch(spark):
    with overridden(spark, {BATCH_BYTES: "1"}):
        yield


@pytest.fixture
def split_hot_keys(spark):
    """Set the hot-key threshold to 12 rows and disable AQE coalescing so hot keys stay split."""
    settings = {
        HOT_KEY_ROWS: "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield
