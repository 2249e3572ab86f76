import os
from pathlib import Path

import pytest

from bindery.session import build_session, session_settings
from tests.messy_export import generate_messy_tables
from tests.support import LARGE_DATASET_CONF, write_export

# Excluded from the event log because the tests only read aggregate metrics for completed stages.
VERBOSE_LISTENER_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("JobStart", "StageSubmitted", "TaskStart", "TaskEnd")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(VERBOSE_LISTENER_EVENTS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_export(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATASET_CONF):
        yield
