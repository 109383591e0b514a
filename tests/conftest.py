import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firstsight.session import build_session
from tests import odd_site
from tests.tables import Site

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use a non-site zone with a DST change in the test month.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        # Much of the code under test runs only once, so limit the JIT to the faster C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def session_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)


def _get_sample_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: seven weeks of logs from a small company."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to the 10x sample dataset, which is large enough to evaluate estimates and models."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_site.populate(Site(tmp_path_factory.mktemp("odd"))).path


@pytest.fixture
def site(tmp_path: Path) -> Site:
    return Site(tmp_path / "tables")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
