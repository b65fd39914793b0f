import os
from pathlib import Path

import pytest

from loadbay.session import build_session
from loadbay.sources.catalog import Sources
from tests.messy import generate_messy_tables
from tests.physical_plans import watching_writes
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loadbay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    with watching_writes():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that writes source tables from lists of rows.

    Omitted tables are empty and omitted columns are null.
    """
    return lambda **tables: write_tables(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture
def sources_with(spark, folder_with):
    return lambda **tables: Sources.from_folder(spark, folder_with(**tables))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
