import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from secweave.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("secweave-tests", cores=4, partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
