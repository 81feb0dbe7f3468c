"""Intermediate tables materialized in the cluster's shared storage.

Results that are reused, or that feed the next iteration of a loop, are written as Parquet under
`spark.checkpoint.dir`. This truncates their lineage, protects against executor loss, and provides
the actual table size for deciding whether a broadcast is safe.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.errors import ConfigurationError
from scorebook.filesystem import FileSystem
from scorebook.sinks.parquet_tables import write_table

# Parquet can compress many rows into a few bytes, so broadcasts are also limited by row count.
MAX_BROADCAST_ROWS = 500_000

# The current thread's workspace, stored as a Spark local property so child threads inherit it.
_WORKSPACE_PROPERTY = "scorebook.workspace"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="scorebook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a path in the shared folder that is unique across jobs and runs."""
    workspace = spark.sparkContext.getLocalProperty(_WORKSPACE_PROPERTY)
    return f"{workspace or get_shared_folder(spark) + '/scorebook'}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the `with` block on exit.

    A DataFrame returned by a job may read these tables, so consume it inside the block. Tables
    created outside a temporary workspace are retained, like Spark's own checkpoints.
    """
    sc = spark.sparkContext
    previous_workspace = sc.getLocalProperty(_WORKSPACE_PROPERTY)
    root = get_shared_folder(spark)
    with FileSystem(spark, root).temporary_folder(
        f"{root}/scorebook/workspace-"
    ) as folder:
        sc.setLocalProperty(_WORKSPACE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_WORKSPACE_PROPERTY, previous_workspace)


@dataclass
class StoredTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    path: str
    measured: dict[str, Any]

    @property
    def row_count(self) -> int:
        return self.measured["row_count"]

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
        if self.row_count > MAX_BROADCAST_ROWS:
            return False
        spark = self.rows.sparkSession
        return FileSystem(spark, self.path).size(self.path) <= _get_broadcast_threshold(
            spark
        )

    def broadcast_if_small(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit. For skewed keys, see `lookup_join`."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def store(frame: DataFrame, /, **measures: Column) -> StoredTable:
    """Materialize `frame`, computing its row count and `measures` aggregates in the same pass."""
    return _write_with_metrics(
        make_unique_path(frame.sparkSession, "table"), frame, measures
    )


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that keeps at most two iterations in storage."""

    def __init__(self, spark: SparkSession):
        self._root = make_unique_path(spark, "loop")
        self._files = FileSystem(spark, self._root)
        self._latest: str | None = None

    def replace(self, frame: DataFrame) -> StoredTable:
        """Checkpoint `frame` and delete the previous checkpoint, which must not be read again."""
        folder = self._files.make_own_folder(f"{self._root}/pass-")
        table = _write_with_metrics(f"{folder}/table", frame, {})
        if self._latest is not None:
            self._files.remove_own_folder(self._latest)
        self._latest = folder
        return table


def _write_with_metrics(
    path: str, frame: DataFrame, measures: dict[str, Column]
) -> StoredTable:
    observation = Observation()
    measures = {"row_count": F.count("*"), **measures}
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return StoredTable(write_table(observed_df, path), path, observation.get)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared storage and return a DataFrame that reads it back."""
    return write_table(frame, make_unique_path(frame.sparkSession, "table"))
