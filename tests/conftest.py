"""Shared fixtures for the Spark session and test data directories."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.building import LARGE_DATA_CONF, write_tables
from tests.comparing import bag
from trendlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of realistic tables with a few thousand repositories."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def answer(spark, tmp_path):
    """Factory that writes the given tables and builds a query runner returning sorted rows."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        return lambda query, *columns: bag(query(spark, data_dir), *columns)

    return make_query_runner


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def task_totals(spark, tmp_path_factory):
    """Context manager that records a Spark event log and aggregates task metrics on exit."""
    jvm, scala_sc = spark._jvm, spark._jsc.sc()

    @contextmanager
    def capture_task_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        totals = Counter()
        log_conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
        log_conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            scala_sc.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        scala_sc.listenerBus().waitUntilEmpty()
        listener.start()
        scala_sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            scala_sc.listenerBus().waitUntilEmpty()
            scala_sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "block").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                totals["rows_read"] += metrics["Input Metrics"]["Records Read"]

    return capture_task_metrics


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(params=["small", "huge"])
def at_either_size(request):
    """Run a test against both the small-data and the large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
