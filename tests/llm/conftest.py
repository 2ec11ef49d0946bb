import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from reelcart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "reelcart-llm-tests",
        master="local[*]",
        checkpoint_dir=tempfile.mkdtemp(prefix="reelcart-llm-tests-"),
        extra_conf={"spark.sql.shuffle.partitions": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="reelcart-llm-run-")
