import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook.catalog import JOBS
from duebook.session import build_session
from duebook.sources.warehouse import Warehouse
from duebook.sources.workspace import materialize
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny inputs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with about 18,000 invoices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Directory of realistic tables with about 1,800 invoices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with frequent ties, boundary values and dirty data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables that are all empty except for the exchange rates."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def started_jobs(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Start background jobs for all selected tests that use ``job_result``.

    On small tables, runtime is mostly single-threaded query planning, so several jobs can run
    concurrently.
    """

    def run_job(spark: SparkSession, job: str, data_dir: str) -> DataFrame:
        return materialize(JOBS[job](spark.newSession(), data_dir))

    get_fixture = request.getfixturevalue
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "job_result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (job, tables): pool.submit(
            run_job, get_fixture("spark"), job, get_fixture(tables)
        )
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(
    started_jobs: dict[tuple[str, str], Future], job: str, tables: str
) -> DataFrame:
    """Result of running ``job`` on the directory provided by the fixture named in ``tables``."""
    return started_jobs[job, tables].result()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
