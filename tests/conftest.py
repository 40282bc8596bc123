import os

import pytest

from tidewater.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="tidewater-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()
