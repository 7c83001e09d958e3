import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from creaseline.catalog import JOBS, STEPS
from creaseline.session import BROADCAST_BYTES, GROUP_ROWS, create_session
from creaseline.sources.schemas import INPUT_SCHEMAS
from tests import awkward, worked
from tests.builders import write_parquet

# Force tiny tables through every large-scale code path, in a time zone with a fractional-hour UTC offset.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    GROUP_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session with its own config and temporary views on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny stages, so tune for low startup overhead rather than throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_huge"])
def either_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test twice: with the default config and with ``LARGE_SCALE_CONF``."""
    return session_with(
        spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of edge cases and return its directory."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def folders(
    data_root: Path, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each valid value of a test's ``folder`` parameter to its data directory."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, schema in INPUT_SCHEMAS.items():
        write_parquet(empty_dir / f"{table}.parquet", [], schema)
    worked.write_tables(worked_dir := tmp_path_factory.mktemp("worked"))
    supplied_dirs = {scale: str(data_root / scale) for scale in ("sf0.01", "sf0.1")}
    generated_dirs = {
        "awkward": awkward_dir,
        "awkward_as_if_huge": awkward_dir,
        "empty": str(empty_dir),
        "worked": str(worked_dir),
    }
    return supplied_dirs | generated_dirs


@pytest.fixture
def data_dir(folders: dict[str, str], folder: str) -> str:
    return folders[folder]


@pytest.fixture
def result(
    running_queries: dict[tuple[str, str], Future], name: str, folder: str
) -> pa.Table:
    """Wait for the query ``name`` to finish on ``folder`` and return its result."""
    return running_queries[name, folder].result()


@pytest.fixture(scope="session", autouse=True)
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict]:
    """Compute every ``result`` the selected tests need in the background while the other tests run.

    Small jobs are dominated by stage scheduling latency, so running them concurrently is much faster.
    """

    def run_query(name: str, folder: str) -> pa.Table:
        session = session_with(
            spark, LARGE_SCALE_CONF if folder.endswith("as_if_huge") else {}
        )
        return (JOBS | STEPS)[name](session, folders[folder]).toArrow()

    test_params = [
        test.callspec.params
        for test in request.session.items
        if "result" in test.fixturenames
    ]
    query_keys = dict.fromkeys(
        (params["name"], params["folder"]) for params in test_params
    )
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda test: "result" in test.fixturenames)
