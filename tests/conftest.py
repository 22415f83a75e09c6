"""Shared fixtures."""

import pytest

from spotcast.operators import combine, quantiles, series
from spotcast.session import build_session
from spotcast.sources import tables
from tests.odd_tables import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession shared by all tests."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Tests run many tiny jobs, so code compilation dominates their runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("spotcast tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, sample_dir, tmp_path_factory):
    """Return a directory of the sample tables with handcrafted edge-case rows added."""
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def huge_data(monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(series, "MAX_SHORT_ROWS", 1)
    monkeypatch.setattr(series, "CHUNK_ROWS", 200)
    monkeypatch.setattr(combine, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(tables, "MAX_LISTED_RUNS", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_RUNS", 1)
    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 100)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test once with the default thresholds and once with ``huge_data``."""
    if request.param == "huge":
        request.getfixturevalue("huge_data")
