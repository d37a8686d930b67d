import tempfile

import pytest

from marquee.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "marquee-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-"))
    yield session
    session.stop()
