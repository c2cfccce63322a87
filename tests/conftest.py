from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from signalloom.session import local_session
from tests.building import LARGE_SCALE_CONF, settings, write_archive
from tests.odd_archive import make_edge_case_tables

# On tiny datasets, code generation and JIT compilation take longer than execution.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(settings=FAST_STARTUP_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    """Return the path of a sample archive that is large enough for estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive of edge cases and return its path."""
    return write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs: keys are split and broadcast joins are disabled."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
