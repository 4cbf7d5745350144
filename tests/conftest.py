import os
from pathlib import Path

import hypothesis
import pytest

from placetally.session import build_session
from tests import odd_tables
from tests.helpers import as_if_large, write_tables

# Use deterministic examples, and disable timing checks that would fail while Spark is busy.
hypothesis.settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_input_tables()
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def any_dir(request, spark):
    """Yield the sample data directory, or the edge-case one with large-table code paths forced."""
    if request.param == "sample":
        yield request.getfixturevalue("data_dir")
    else:
        with as_if_large(spark):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture
def at_scale(spark):
    with as_if_large(spark):
        yield
