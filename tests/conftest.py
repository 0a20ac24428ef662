import os

import pytest

from dealsync.operators.broadcasting import BROADCAST_BYTES_CONF
from dealsync.operators.skew import HOT_KEY_ROWS_CONF
from dealsync.session import CHECKPOINT_DIR_KEY, build_session
from dealsync.storage.store import ROWS_PER_FILE_KEY, INDEX_MIN_BYTES_KEY
from tests.odd_tables import EdgeCaseTables
from tests.support import settings, write_tables

# Forces small inputs through the large-scale code paths: hot keys are split, broadcast size checks
# fail and partitions are not coalesced.
LARGE_SCALE_CONFIG = {
    HOT_KEY_ROWS_CONF: "25",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def indexed(spark):
    """Force even small stored tables to be written as many files with an index."""
    with settings(spark, {ROWS_PER_FILE_KEY: "20", INDEX_MIN_BYTES_KEY: "0"}):
        yield


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseTables(7).tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables with the default config, then edge cases with the large-scale one."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
