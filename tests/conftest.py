"""Shared fixtures. All people, clubs, places and pages in these tests are fictional."""

import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from clubstats.session import build_session
from clubstats.sources.store import Store
from tests.samples import write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "clubstats tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On tiny datasets the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use neither UTC nor the challenge's time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the sample input tables. ``TEST_SCALE`` selects the subfolder of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on the sample tables")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that writes input rows to a new folder and runs a job on it with any extra arguments."""
    input_dirs = (tmp_path / f"inputs {i}" for i in itertools.count())
    return lambda job, *args, **tables: job(
        spark, write_inputs(next(input_dirs), **tables), *args
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small data spans all shuffle partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
