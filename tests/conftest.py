import os
from pathlib import Path

import pytest

from playshelf.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a large UTC offset, to catch results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "8g",
            # The tests run many short jobs, for which the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(archives) -> str:
    return str(archives / "sf0.01")


@pytest.fixture(scope="session")
def small_archive(archives) -> str:
    return str(archives / "sf0.001")


@pytest.fixture(scope="session")
def large_archive(archives) -> str:
    return str(archives / "sf0.1")
