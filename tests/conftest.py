import os
import sys

import pytest
from hypothesis import settings

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# Generated cases are derived from each test's name, so every run checks the same inputs.
settings.register_profile("repeatable", derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    from bagspark.session import build_session
    session = build_session("local[4]", app_name="bagspark-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import scale_dir
    return scale_dir("sf0.01")
