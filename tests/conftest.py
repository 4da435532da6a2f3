"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from marklake.queries.catalog import QUERIES
from marklake.session import build_session
from marklake.sources.scratch import checkpoint
from tests.awkward_tables import write_edge_case_tables

# Exercise large-scale code paths on small data: split small groups and disable AQE coalescing.
LARGE_SCALE_CONF = {
    "spark.marklake.largeGroupRows": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many small plans once each, so the fast C1 JIT compiler works best.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_folder, tmp_path_factory) -> str:
    """Return a directory containing the smallest input tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_folder / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture
def meter(spark):
    """Return a factory for an accumulator and a DataFrame wrapper that counts every row read."""

    def make_row_counter():
        accumulator = spark.sparkContext.accumulator(0)
        count_row = udf(
            lambda: accumulator.add(1) or True, "boolean"
        ).asNondeterministic()
        return accumulator, lambda df: df.filter(count_row())

    return make_row_counter


@pytest.fixture(scope="session")
def session_as_if_large(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def start_queries(request):
    """Yield a function that runs the queries for the module's selected tests concurrently.

    The function returns futures keyed by query name. Small queries spend most of their time in
    planning, so running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = [
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def submit_queries(session, tables_dir):
        def run_query(name):
            return checkpoint(QUERIES[name](session, tables_dir))

        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }

    yield submit_queries
    pool.shutdown(cancel_futures=True)
