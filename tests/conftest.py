import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from reelcart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "reelcart-tests",
        master="local[*]",
        checkpoint_dir=tempfile.mkdtemp(prefix="reelcart-tests-"),
        extra_conf={"spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="reelcart-run-")
