import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from salesprep.session import build_session, session_settings
from salesprep.sources.store import TableStore
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS

# Each Hypothesis example runs a Spark job, so property tests use a few large batches.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The test tables are tiny, so favor fast JIT compilation over peak performance.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def folder(request: pytest.FixtureRequest, data_root: Path, awkward: Path) -> Path:
    """Return the sample or edge-case data directory selected by the indirect parameter."""
    return awkward if request.param == "awkward" else data_root / request.param


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-scale and large-scale code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
