"""Groups of tables with atomic multi-table commits and partition-level overwrites."""

import json
import logging
from collections import deque
from collections.abc import Collection
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.errors import ExtractError
from scorebook.filesystem import FileSystem
from scorebook.session import run_concurrently
from scorebook.sinks.parquet_tables import KEPT_VERSIONS

logger = logging.getLogger(__name__)

PartitionValues = Collection[int | None]


class PartitionOverwrite(NamedTuple):
    """`rows` overwrite the partitions listed in `parts` and any other partition they belong to."""

    rows: DataFrame
    parts: PartitionValues = ()


class TableGroup:
    """Tables under `folder`, each partitioned by an integer such as the season. Single writer only.

    A commit writes the changed partitions to new directories, then writes a manifest that maps
    every partition of every table to its current directory. Readers use the latest manifest, so
    they never see a partial commit. Directories from previous runs are never deleted here.

    A table not listed in `divided_by` has a single `None` partition and is written without a
    shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, **divided_by: Column):
        self._spark = spark
        self._folder = folder
        self._divided_by = divided_by
        self._files = FileSystem(spark, folder)
        self._own_folders: set[str] = set()
        self._recently_listed: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def has(self, name: str) -> bool:
        return name in self._latest()["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must not be reapplied."""
        return self._latest()["batch_id"] >= batch_id

    def read(self, name: str, parts: PartitionValues | None = None) -> DataFrame:
        """Read a table, or only the partitions in `parts` without listing or opening the others."""
        metadata = self._latest()["tables"].get(name)
        if metadata is None:
            raise ExtractError(
                f"The table {self._folder}/{name} has not been written yet"
            )
        folders = metadata["parts"]
        selected = (
            folders.keys() if parts is None else folders.keys() & set(map(str, parts))
        )
        reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(
            *(f"{self._folder}/{folders[part]}/part={part}" for part in selected)
        )

    def changed_parts(self, name: str) -> set[int | None]:
        """Return the table's partitions written or emptied since the group's first commit."""
        first_manifest = json.loads(
            self._files.read_text(f"{self._folder}/_commits/{0:010d}")
        )
        initial_parts = first_manifest["tables"].get(name, {"parts": {}})["parts"]
        current_parts = self._latest()["tables"][name]["parts"]
        changed = {part for part, _ in initial_parts.items() ^ current_parts.items()}
        return {None if part == str(None) else int(part) for part in changed}

    def with_stored(self, name: str, rows: DataFrame) -> PartitionOverwrite:
        """Build an overwrite that unions `rows` with the existing rows in their partitions."""
        if not self.has(name):
            return PartitionOverwrite(rows)
        parts = [
            part for (part,) in rows.select(self._divided_by[name]).distinct().collect()
        ]
        return PartitionOverwrite(rows.unionByName(self.read(name, parts)), parts)

    def fill_once(self, name: str, rows: DataFrame) -> None:
        """Create the table `name` from `rows` if it does not exist."""
        if not self.has(name):
            self.commit({name: PartitionOverwrite(rows)})

    def replace_undivided(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite unpartitioned tables in a single atomic commit."""
        self.commit(
            {name: PartitionOverwrite(rows, [None]) for name, rows in tables.items()}
        )

    def commit(
        self, changes: dict[str, PartitionOverwrite], batch_id: int = -1
    ) -> None:
        """Apply `changes` to their tables atomically."""
        manifest = self._latest()
        manifest["version"] += 1
        manifest["batch_id"] = max(manifest["batch_id"], batch_id)
        version = f"{manifest['version']:010d}"

        def write_table(name: str) -> dict[str, Any]:
            rows = changes[name].rows
            replaced = set(map(str, changes[name].parts))
            existing = manifest["tables"].get(name, {"parts": {}})["parts"]
            retained = {
                part: folder
                for part, folder in existing.items()
                if part not in replaced
            }
            parts = retained | self._write(name, rows, version)
            return {"schema": rows.schema.jsonValue(), "parts": parts}

        manifest["tables"].update(
            zip(changes, run_concurrently(self._spark, write_table, changes))
        )
        with self._files.temporary_folder(
            f"{self._folder}/_commits/draft-"
        ) as staging_dir:
            self._files.write_text(f"{staging_dir}/list", json.dumps(manifest))
            self._files.move(
                f"{staging_dir}/list", f"{self._folder}/_commits/{version}"
            )
        logger.info("Committed version %d of %s", manifest["version"], self._folder)
        self._remove_own_outdated(manifest)

    def _write(self, name: str, rows: DataFrame, version: str) -> dict[str, str]:
        # The underscore hides the directory, so a plain read can't load all versions as one table.
        path = self._files.make_own_folder(f"{self._folder}/{name}/_{version}-")
        folder = path.removeprefix(f"{self._folder}/")
        self._own_folders.add(folder)
        if name in self._divided_by:
            partition_col = F.coalesce(
                self._divided_by[name].cast("string"), F.lit(str(None))
            )
            partitioned_df = rows.withColumn("part", partition_col).hint(
                "rebalance", "part"
            )
            partitioned_df.write.mode("append").partitionBy("part").parquet(path)
        else:
            # Avoid `partitionBy`: it makes every task sort its rows, even for a constant key.
            rows.write.parquet(f"{path}/part={None}")
        partition_dirs = (
            entry for entry in self._files.names(path) if entry.startswith("part=")
        )
        return {entry.removeprefix("part="): folder for entry in partition_dirs}

    def _remove_own_outdated(self, manifest: dict[str, Any]) -> None:
        """Delete directories created by this writer that no recent manifest references."""
        tables = manifest["tables"].values()
        self._recently_listed.append(
            {path for table in tables for path in table["parts"].values()}
        )
        for folder in self._own_folders.difference(*self._recently_listed):
            self._own_folders.remove(folder)
            self._files.remove_own_folder(f"{self._folder}/{folder}")

    def _latest(self) -> dict[str, Any]:
        versions = list(
            filter(str.isdigit, self._files.names(f"{self._folder}/_commits"))
        )
        if not versions:
            return {"version": -1, "batch_id": -1, "tables": {}}
        return json.loads(
            self._files.read_text(f"{self._folder}/_commits/{versions[-1]}")
        )
