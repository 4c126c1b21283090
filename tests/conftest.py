"""Shared fixtures for the Spark session and landing datasets."""

from __future__ import annotations

import os

import pytest

from reelmart.loads.refresh import refresh_warehouse
from reelmart.session import SINGLE_NODE_SETTINGS, build_session
from tests.landings import DirtySkewedDataset, write_landing, make_empty_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g -Dderby.system.home={spark_dir}"
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes timezone-naive timestamps that are wrongly treated as instants.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session("local[*]", SINGLE_NODE_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def small_sample():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_rows():
    return DirtySkewedDataset(seed=1).tables()


@pytest.fixture(scope="session")
def odd(tmp_path_factory, odd_rows):
    return write_landing(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("empty"), **make_empty_tables())


@pytest.fixture(scope="session")
def odd_load(spark, odd, tmp_path_factory):
    return refresh_warehouse(spark, odd, str(tmp_path_factory.mktemp("odd-warehouse")))


@pytest.fixture(scope="session")
def sample_warehouse(spark, small_sample, tmp_path_factory):
    """Return the root path of a published warehouse for read-only tests."""
    load_result = refresh_warehouse(
        spark, small_sample, str(tmp_path_factory.mktemp("warehouse"))
    )
    assert load_result.published
    return load_result.tables.root


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "published tables")
