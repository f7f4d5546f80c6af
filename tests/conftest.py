"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest

from segmentkit.session import build_session
from tests.awkward_tables import write_edge_case_tables

EDGE_CASE_DATASET = "awkward"
MODEL_DATASET = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=EDGE_CASE_DATASET,
        help=f"data folders to check queries on, with commas: '{EDGE_CASE_DATASET}' or names under TEST_DATA_DIR",
    )
    parser.addoption(
        "--model-tables",
        default=MODEL_DATASET,
        help="the data folder to judge models on",
    )
    parser.addoption(
        "--tuning-trees",
        type=int,
        default=2,
        help="trees in each of the 40 fits of a tuning test",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", EDGE_CASE_DATASET).split(
            ","
        )
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and a March DST transition expose accidental use of local dates.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def model_dir(request):
    """Return the path to a dataset large enough to evaluate model quality."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"],
        request.config.getoption("--model-tables", MODEL_DATASET),
    )


@pytest.fixture
def data_dir(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def output(tmp_path):
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def with_setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def count_jobs(spark):
    """Return a function that runs an action and counts the Spark jobs it triggers."""

    def run_and_count_jobs(action):
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    return run_and_count_jobs
