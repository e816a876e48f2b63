import os

import pytest
from pyspark.sql import SparkSession

TABLES = ("text_lines", "count_lines", "sky_objects", "scoring_requests", "incident_docs", "dispatch_calls", "events", "documents")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("corvid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # a zone far from UTC, so that any dependence on the session zone shows up
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def tiny():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{data_dir()}/odd"


@pytest.fixture
def scratch(spark):
    from corvid.session import fresh_dir

    return lambda purpose: fresh_dir(spark, f"test-{purpose}")
