import os
from pathlib import Path

import pytest

from threadmill.operators.ancestry import BROADCAST_SPANS_SETTING
from threadmill.operators.skew import HOT_KEY_SETTING
from threadmill.session import build_session
from threadmill.sources.scratch import scratch_scope
from threadmill.sources.tables import ForumTables


@pytest.fixture(scope="session")
def spark():
    """A session with a large UTC offset, to expose any dependence on the session time zone."""
    session = build_session(
        "threadmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Vancouver",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with low thresholds, so that small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "5")
    session.conf.set(BROADCAST_SPANS_SETTING, "120")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, tables_dir):
    return ForumTables(spark, tables_dir)
