"""Shared fixtures: a local Spark session, test data directories and DataFrame factories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from martsmith.operators.frames import create_literal_df
from martsmith.session import create_session
from martsmith.sources import cafe, mall
from tests.awkward_data import generate_edge_case_tables, write_tables


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset to catch results that depend on its time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("martsmith-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, *rows):
        return create_literal_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def source(spark):
    """Return a factory that builds a source table DataFrame from dicts. Omitted columns are null."""

    def create_source_df(table_name: str, *rows: dict):
        schema = {**mall.SCHEMAS, **cafe.SCHEMAS}[table_name]
        columns = StructType.fromDDL(schema).names
        return create_literal_df(
            spark, [[row.get(column) for column in columns] for row in rows], schema
        )

    return create_source_df
