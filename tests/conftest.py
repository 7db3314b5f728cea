"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from claimloom import build_session, load_model, output_folder
from tests.awkward_book import generate_edge_case_tables
from tests.small_book import small_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(test_data_dir):
    """Return the path to a dataset of 10,000 realistic claims rows and their related tables."""
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **small_tables())


@pytest.fixture(scope="session")
def small_model(spark, small_dir):
    return load_model(spark, small_dir)


@pytest.fixture
def home(spark, tmp_path):
    """Return an isolated output folder for each test."""
    return output_folder(spark, str(tmp_path / "output"))
