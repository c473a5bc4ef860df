import os
import tempfile

import pytest

from airgrid.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("airgrid-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airgrid-test-ckpt-"))
    session.conf.set("airgrid.store.dir", tempfile.mkdtemp(prefix="airgrid-test-store-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
