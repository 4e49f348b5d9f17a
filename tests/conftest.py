import os
import tempfile

import pytest

from foodlens.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd copies of the feeds."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="foodlens-tests-")
    session = build_session("local[4]", 4, checkpoint_dir=os.path.join(scratch, "ckpt"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="foodlens-run-")
