import os
from pathlib import Path

import pytest

from tests.support.awkward import write_warehouse
from trainyard.session import SHARED_FOLDER_SETTING, build_session

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--warehouse",
        action="append",
        help="check the queries on this folder under TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "warehouse" in metafunc.fixturenames:
        names = metafunc.config.getoption("warehouse", None) or ["sf0.001", "awkward"]
        metafunc.parametrize("warehouse", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "trainyard-tests",
        # Retry each failed task once, as a cluster would after losing an executor.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_warehouse(data_folder, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("awkward"), data_folder / "sf0.001")


@pytest.fixture
def warehouse(request, data_folder):
    """Return the path of the requested warehouse; "awkward" selects the small edge-case dataset."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_warehouse")
    return str(data_folder / request.param)


@pytest.fixture
def folder(tmp_path):
    """Return a path that does not exist yet. The space in it catches code that treats paths as URLs."""
    return str(tmp_path / "job output")
