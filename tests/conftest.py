import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from scanledger.session import build_session
from tests.hostile_export import write_adversarial_export


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes results that depend on the session time zone.
    # The 2 in local[*, 2] allows a failed task to be retried, as on a cluster.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configured):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def sample_export():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample export sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_export(folder)
    return str(folder)
