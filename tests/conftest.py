import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from marketlake.session import local_session

    s = local_session(cores=8, shuffle_partitions=8, app="marketlake-tests")
    yield s


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.support import data_dir

    return data_dir("odd")
