"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from foldsmith import settings
from foldsmith.session import build_session
from tests.awkward import write_edge_case_tables, write_null_filled_tables

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}
# Low thresholds let a few hundred rows exercise the code paths intended for billions.
FORCE_DISTRIBUTED_CONF = {
    settings.BROADCAST_BYTES: 0,
    settings.ROWS_PER_RANGE: 20,
    settings.POINTS_PER_CELL: 40,
    settings.VALUES_PER_PARTITION: 40_000,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", LOCAL_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    """Return the path to a dataset large enough for meaningful model quality metrics."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=[0, 5], ids=["empty", "all_null"])
def bare(request, tiny, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("bare")
    write_null_filled_tables(Path(tiny), data_dir, request.param)
    return str(data_dir)


@pytest.fixture
def cluster_sized(spark):
    for setting, value in FORCE_DISTRIBUTED_CONF.items():
        spark.conf.set(setting.key, value)
    yield
    for setting in FORCE_DISTRIBUTED_CONF:
        spark.conf.unset(setting.key)


@pytest.fixture(params=["one_task", "cluster_sized"])
def any_size(request):
    """Run a test with the default thresholds, then with low ones that force the distributed code paths."""
    if request.param == "cluster_sized":
        request.getfixturevalue("cluster_sized")
