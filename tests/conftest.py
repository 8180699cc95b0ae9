import os
import sys
import tempfile

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path[:0] = [HERE, os.path.dirname(HERE)]

from shelfwatch.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shelfwatch-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-tests-"))
    yield session
