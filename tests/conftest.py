import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from surgeline.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="surgeline-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
