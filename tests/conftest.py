import tempfile

import pytest

from tests.helpers import duck_connection, scale_root
from viewpulse.session import create_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="viewpulse-tests-")
    session = create_session("local[8]", "viewpulse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return scale_root(request.param)


@pytest.fixture(scope="session")
def duck_for():
    connections = {}

    def get(path):
        if path not in connections:
            connections[path] = duck_connection(path)
        return connections[path]
    return get
