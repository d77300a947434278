import os

import pytest

from tallymart.cleaning.export import CleanExport
from tallymart.marts.export import MartExport
from tallymart.session import build_session
from tallymart.sources.warehouse import Warehouse
from tests.exports import generate_dirty_tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(scale_factor: str) -> str:
    """Return the path of the realistic dataset for a scale factor, skipping the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("tangled"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tangled(spark, tangled_dir) -> CleanExport:
    return MartExport.from_parquet(spark, tangled_dir)


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that builds an export from rows for the given raw tables; other tables are empty."""
    return lambda **tables: MartExport.from_parquet(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
