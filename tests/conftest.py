import os

import pytest

from shelflife.session import ROWS_PER_TASK_KEY, build_session
from tests.made_up import write_edge_case_month
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with a half-hour offset and DST, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small one-month dataset with hot keys, missing IDs, duplicates and malformed values."""
    return write_edge_case_month(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize tests over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for large data: slicing, salting and shuffle joins."""
    with session_settings(
        spark, {ROWS_PER_TASK_KEY: "25", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
