import os
import sys

import pytest

from scrubline.session import build_session
from scrubline.sources.schemas import SCHEMAS
from tests.odd_rows import make_edge_case_tables
from tests.support import routes_of_huge_tables, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # On small inputs, the JVM's optimizing compiler costs more time than it saves. Its default
            # process launch mechanism also slows down the chmod that Hadoop runs for every local file.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux"),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    for table, rows in make_edge_case_tables().items():
        write_rows(directory, table, rows[::2])
        write_rows(directory, table, rows[1::2])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_rows(directory, table, [])
    return str(directory)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a job on input tables given as lists of rows."""

    def run_job(job, **tables):
        for table, rows in tables.items():
            write_rows(data_dir, table, rows)
        return job(spark, data_dir)

    return run_job


@pytest.fixture
def as_if_large(spark):
    with routes_of_huge_tables(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
