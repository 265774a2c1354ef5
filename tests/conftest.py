import os

import pytest

from tallyhouse.operators import bloom, components, lookup
from tallyhouse.session import build_session
from tallyhouse.sources import landed
from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the provided sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables with edge-case rows and skewed keys, and return their directory."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force large-scale code paths on small inputs: many blocks and batches, shuffle joins and salted keys."""
    monkeypatch.setattr(lookup, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(lookup, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    monkeypatch.setattr(landed, "LARGE_FILE_BYTES", 2000)
    monkeypatch.setattr(bloom, "SCREEN_FROM_BYTES", 0)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables with default settings and on the edge-case tables with large-scale code paths."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
