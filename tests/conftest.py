import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from orderstar.session import build_session, WORKDIR_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="orderstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(WORKDIR_CONF, None):
        session.conf.set(WORKDIR_CONF, tempfile.mkdtemp(prefix="orderstar-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def tiny_tables(data_root):
    return os.path.join(data_root, "sf0.001")
