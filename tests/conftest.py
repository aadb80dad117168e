"""Shared Spark session and dataset fixtures."""

import os

import pytest

from cartlight.session import get_local_session
from tests import shops
from tests.plans import unscalable_operators


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC zone with a DST change in the data, to catch time zone dependence."""
    session = get_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scalable_plans(spark):
    """Fail a test in which Spark ran a cross join, a global window or Python on the executors."""
    with unscalable_operators(spark) as violations:
        yield
    assert violations == []


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_shop():
    """A generated shop dataset with about 40,000 events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    """A generated shop dataset with about 400,000 events, for evaluating models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    """A small synthetic dataset of edge cases: ties, nulls, duplicates and boundary values."""
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """A shop dataset whose tables are all empty."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def any_shop(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
