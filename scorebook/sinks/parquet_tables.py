"""Parquet tables: write-once, versioned with atomic commits, or partitioned by season."""

import logging
import re
from collections import deque
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.errors import ExtractError
from scorebook.filesystem import FileSystem
from scorebook.session import run_concurrently

logger = logging.getLogger(__name__)

# A long-running writer, such as a stream, retains this many of its own versions for readers.
KEPT_VERSIONS = 10

_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]+")
_COMMITTED = "_COMMITTED"
_FILLED = "_FILLED"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if `path` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A single-writer table with atomic commits, so readers never see a partial write.

    Each version is a separate numbered Parquet directory that becomes visible once it contains an
    empty `_COMMITTED` marker file. A version can therefore be computed from the previous one, and
    interrupted writes are ignored. Cleanup of versions from earlier runs is left to the storage
    retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self._own_versions: deque[str] = deque()

    def version(self) -> int:
        """Return the latest committed version number (zero-based), or -1 if there is none."""
        latest = self._latest()
        return -1 if latest is None else int(latest[1])

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        latest = self._latest()
        if latest is None:
            raise ExtractError(f"The table {self._path} has not been written yet")
        return self._spark.read.parquet(f"{self._path}/{latest[0]}")

    def commit(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Commit `df` as the next version and read it back.

        `validate` runs on the written rows before the commit. If it raises, the table is unchanged.
        """
        return self._commit(df, self.version() + 1, validate)

    def read_with(self, rows: DataFrame) -> DataFrame:
        """Union `rows` with the latest version, if there is one."""
        return rows if self.version() < 0 else rows.unionByName(self.read())

    def add_batch(
        self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union a micro-batch's `rows` with the table, apply `merge` and commit the result.

        The batch ID is used as the version number, so replaying a batch is idempotent.
        """
        if self.version() >= batch_id:
            return self.read()
        return self._commit(merge(self.read_with(rows)), batch_id)

    def _commit(
        self,
        df: DataFrame,
        version: int,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        version_dir = self._files.make_own_folder(f"{self._path}/{version:010d}-")
        try:
            df.write.mode("append").parquet(version_dir)
            written_df = self._spark.read.schema(df.schema).parquet(version_dir)
            if validate is not None:
                validate(written_df)
        except Exception:
            self._files.remove_own_folder(version_dir)
            raise
        self._files.write_text(f"{version_dir}/{_COMMITTED}", "")
        logger.info("Committed version %d of %s", version, self._path)
        self._own_versions.append(version_dir)
        if len(self._own_versions) > KEPT_VERSIONS:
            self._files.remove_own_folder(self._own_versions.popleft())
        return written_df

    def _latest(self) -> re.Match[str] | None:
        for name in reversed(self._files.names(self._path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and self._files.exists(f"{self._path}/{name}/{_COMMITTED}"):
                return match
        return None


def commit_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Concurrently commit a new version of `<folder>/<name>` for each named DataFrame."""

    def commit(name: str) -> DataFrame:
        return VersionedTable(spark, f"{folder}/{name}").commit(tables[name])

    return dict(zip(tables, run_concurrently(spark, commit, tables)))


class SeasonTable:
    """A table partitioned by season, so each season can be read and overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, season: str = "yearid"
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._season = season
        self._files = FileSystem(spark, path)

    def seasons(self) -> list[int]:
        """List the seasons that have a partition, excluding the null partition."""
        pattern = re.compile(rf"{self._season}=(-?\d+)")
        matches = map(pattern.fullmatch, self._files.names(self._path))
        return sorted(int(match[1]) for match in matches if match)

    def read(self) -> DataFrame:
        """Read the whole table. Filtering on the season enables partition pruning."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(self._schema.names)
        )

    def fill_once(self, df: DataFrame) -> None:
        """Run the initial full load from `df`, unless an earlier run completed it."""
        marker = f"{self._path}/{_FILLED}"
        if not self._files.exists(marker):
            self.replace(df, self.seasons())
            self._files.write_text(marker, "")

    def replace(self, df: DataFrame, seasons: Collection[int]) -> None:
        """Overwrite only the partitions listed in `seasons` or present in `df` with its rows."""
        observation = Observation()
        # Rebalance so that large partitions get several well-sized files and small ones get one.
        output_df = df.hint("rebalance", self._season)
        output_df = output_df.observe(
            observation, F.collect_set(self._season).alias("seasons")
        )
        writer = output_df.write.partitionBy(self._season).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._path)
        written_seasons = set(observation.get["seasons"])
        for season in set(seasons) - written_seasons:
            empty_df = df.drop(self._season).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self._path}/{self._season}={season}"
            )
        logger.info(
            "Wrote %d season(s) of %s", len(written_seasons.union(seasons)), self._path
        )
