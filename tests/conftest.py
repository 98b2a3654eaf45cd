import os
import tempfile

import pytest

from skyledger.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="skyledger-tests")
    session.conf.set("spark.skyledger.warehouse.dir", tempfile.mkdtemp(prefix="skyledger-wh-"))
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="skyledger-test-")
