import os
from pathlib import Path

import pytest

from cartstrata.session import create_local_session
from cartstrata.sources.lake import Extract, Lake
from tests.samples import generate_dirty_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark():
    # On inputs this small, the JVM runs faster with only the C1 JIT compiler than with C2 enabled.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = create_local_session(
        4,
        {
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("messy"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def messy_lake(spark, tmp_path, messy_data) -> Lake:
    """Return a lake whose bronze tables and edit logs are seeded from ``messy_data``."""
    return Lake(spark, str(tmp_path / "lake"), seed=Extract(spark, messy_data))
