import os
import tempfile

import pytest

from lendscope.session import OUTPUT_CONF, build_local_session


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(app_name="lendscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(OUTPUT_CONF, tempfile.mkdtemp(prefix="lendscope-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
