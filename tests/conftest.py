"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from scorebook.errors import EmptyExtractError
from scorebook.operators import copies, joins, ranking
from scorebook.session import build_session, run_concurrently
from tests.season import TABLES
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")

# Disable broadcasts and partition coalescing so small tables exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny tasks, each of which would zero a large memory page.
        "spark.buffer.pageSize": "2m",
    }
    with build_session(settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def large_spark(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session that simulates large data, where a few dozen rows trigger skew handling."""
    monkeypatch.setattr(joins, "HEAVY_ROWS", 20)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    monkeypatch.setattr(ranking, "MAX_GATHERED_ROWS", 20)
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 20)
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def other_odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("other-odd"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def season_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("season"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_all_tables(
    spark, large_spark, sample_dir, odd_dir, other_odd_dir, empty_dir
) -> Callable:
    """Run a job on four datasets, passing each result and its input folder to a check.

    With `needs_rows`, the job must raise `EmptyExtractError` on the empty dataset instead.
    """
    cases = {
        "sample": (spark, sample_dir),
        "odd": (spark, odd_dir),
        "seemingly large": (large_spark, other_odd_dir),
        "empty": (spark, empty_dir),
    }

    def run(
        job: Callable, check: Callable[[DataFrame, str], None], needs_rows=False
    ) -> None:
        def run_case(name: str) -> None:
            session, folder = cases[name]
            if needs_rows and name == "empty":
                with pytest.raises(EmptyExtractError):
                    job(session, folder)
                return
            try:
                check(job(session, folder), folder)
            except Exception as error:
                error.add_note(f"on the {name} tables")
                raise

        run_concurrently(spark, run_case, cases)

    return run
