import os

import pytest

from punctua.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_recording
from tests.support.session import FAST_STARTUP_CONF

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in neither UTC nor the transit network's zone, to expose time zone bugs.

    Task retries are enabled to match cluster behavior; a default local session does not retry.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("punctua-tests", "local[*,2]", FAST_STARTUP_CONF | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _recording_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of recordings")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_recording():
    return _recording_path("sf0.001")


@pytest.fixture(scope="session")
def medium_recording():
    return _recording_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_recording(tmp_path_factory):
    return write_recording(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_recording(tmp_path_factory):
    return write_recording(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def recording(request):
    """Parametrize over a realistic recording and one full of ties, nulls and boundary values."""
    return request.getfixturevalue(f"{request.param}_recording")
