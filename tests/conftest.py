import tempfile

import pytest

from loanframe.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8, app="loanframe-tests")
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getConf().get("spark.checkpoint.dir", None) is None and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanframe-test-"))
    yield s


