"""Fixtures shared by all tests."""

import os

import pytest

from orderloom.session import session_builder
from orderloom.sources.shop import ShopReader
from tests import awkward_shop
from tests.helpers import session_setting

# Jobs on small inputs finish before the JVM's optimising compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large dimension tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def sample(spark) -> ShopReader:
    """Return a reader for a dataset with about 60,000 order items."""
    return ShopReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark) -> ShopReader:
    """Return a reader for a dataset with about 600,000 order items."""
    return ShopReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> ShopReader:
    """Return a reader for a small dataset of edge cases and malformed records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return ShopReader(
        spark, awkward_shop.write(data_dir, awkward_shop.generate_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> ShopReader:
    """Return a reader for a dataset whose tables are all empty."""
    return ShopReader(spark, awkward_shop.write(tmp_path_factory.mktemp("empty"), {}))
