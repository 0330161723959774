import json
import os
from pathlib import Path

import pytest

from quayside.runtime import build_session
from quayside.sources.published import PublishedTables
from tests.awkward import generate_edge_case_tables
from tests.releases import generate_edge_case_releases
from tests.tables import write_tables


class DataFolders(dict):
    """Resolves the realistic dataset lazily, so tests that do not use it can run without TEST_DATA_DIR."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"], {"realistic": "sf0.01"}[name]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in a non-UTC zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the realistic, edge-case and empty datasets of published tables."""
    edge_case_tables = {
        **generate_edge_case_tables(seed=1),
        "release_files": generate_edge_case_releases(seed=1),
    }
    return DataFolders(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["realistic", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture
def publish(spark, tmp_path_factory):
    """Write the given rows as published tables, leaving all other tables empty."""
    return lambda **rows_by_table: PublishedTables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def events_of(spark, tmp_path_factory):
    """Run an action and return the Spark event log entries it produced."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def capture_events(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in (log_dir / "log").read_bytes().splitlines()
        ]

    return capture_events
