import os

import hypothesis
import pytest

from fleetprint.session import session_builder
from tests import made_up
from tests.support import write_tables

hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect results."""
    session = (
        session_builder()
        .master(os.environ.get("TEST_MASTER", "local[*]"))
        .config("spark.default.parallelism", "5")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir():
    """Path to a realistic fleet dataset with about 900 trajectories."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_fleet_dir():
    """Path to a fleet dataset ten times the size of ``fleet_dir``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small dataset consisting mostly of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset with saved models and empty input tables."""
    empty_tables = {
        "gps_points": [],
        "plate_labels": [],
        "day_files": [],
        "trace_requests": [],
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **made_up.make_edge_case_tables() | empty_tables
    )
