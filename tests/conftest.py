"""Shared fixtures: a Spark session, datasets, and config that forces the large-input code paths."""

import os

import pytest

from tests import awkward
from tests.helpers import LARGE_INPUT_CONF, settings
from tickvault.session import build_session
from tickvault.sources.landing import Landing
from tickvault.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Jobs on tiny inputs finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a non-UTC zone with daylight saving: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_dataset(data_dir, awkward.tables(seed=7))
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths (hot key splitting and scan pruning) on small test data."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test once on the small-input fast paths and once on the large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))
