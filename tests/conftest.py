import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leasetally.session import build_session, working_tables
from leasetally.sources.store import Store
from leasetally.sources.tables import Tables
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one that is far from UTC and observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def tidy_working_tables() -> Iterator[None]:
    with working_tables():
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1.",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Tables]:
    """Return a factory that builds `Tables` from rows keyed by table name. Unspecified tables are empty."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
