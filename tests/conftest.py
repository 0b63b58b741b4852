import os
import tempfile

import pytest

from tickhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    """A local session; jobs use the session's spark.checkpoint.dir, or a fresh folder if unset."""
    session = build_session(
        "local[4]",
        "tickhouse-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickhouse-shared-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's tables and checkpoints."""
    return tempfile.mkdtemp(prefix="tickhouse-test-")
