from __future__ import annotations

import pytest

from claimloom import Lakehouse, build_session
from tests.awkward import generate_edge_case_rows, write_extracts
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a time zone far from UTC to expose time-zone-dependent results."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs mostly run cold code, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def extracts(tmp_path_factory):
    """Return the directories of the realistic, edge-case and empty extracts, keyed by dataset name."""
    return {
        "realistic": get_test_data_dir("sf0.001"),
        "awkward": write_extracts(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1), files=3
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), {}),
    }
