import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from orderlens.session import local_session

    checkpoints = tempfile.mkdtemp(prefix="orderlens-test-")
    session = local_session(
        8,
        app_name="orderlens-tests",
        extra={"spark.checkpoint.dir": checkpoints, "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.support import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.support import data_dir

    return data_dir("odd")
