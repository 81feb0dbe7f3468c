"""Helpers for comparing results."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from scorebook.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_tables(data_dir: Path | str):
    """Return a DuckDB connection with one view per table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query(data_dir: Path | str, sql: str) -> list[tuple]:
    return open_tables(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that column names, types and rows match `sql` run on the tables in `data_dir`."""
    schema = query(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema
    ]
    assert_rows_equal(df, query(data_dir, sql))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def get_parquet_mtimes(data_dir: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file in `data_dir`. At least one must exist."""
    mtimes = {path.name: path.stat().st_mtime_ns for path in data_dir.glob("*.parquet")}
    assert mtimes
    return mtimes


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and `collect()` call in the block."""
    plans = []

    def patched_parquet(writer, *args, original=DataFrameWriter.parquet):
        plans.append(get_physical_plan(writer._df))
        return original(writer, *args)

    def patched_collect(df, original=ClassicDataFrame.collect):
        plans.append(get_physical_plan(df))
        return original(df)

    with (
        patch.object(DataFrameWriter, "parquet", patched_parquet),
        patch.object(ClassicDataFrame, "collect", patched_collect),
    ):
        yield plans


def count_file_scans(plans: Iterable[str], substring: str) -> int:
    """Count the file scans in `plans` whose path or columns contain `substring`."""
    return sum(
        substring in scan for plan in plans for scan in re.findall(r"FileScan .*", plan)
    )
