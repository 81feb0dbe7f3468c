"""Base class for streaming jobs: input schemas, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorebook.errors import ExtractError
from scorebook.filesystem import FileSystem
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sinks.table_group import PartitionOverwrite, TableGroup
from scorebook.sources.tables import get_declared_schema
from scorebook.workspace import temporary_workspace

SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default, Spark ignores files more than a week older than the newest file.
    "maxFileAge": "36500d",
}


class StreamingJob(ABC):
    """A job that streams Parquet files from `<inbox>/<table>/` and writes to `output_dir`.

    Checkpoints are also stored under `output_dir`, so a job with the same two directories resumes
    where the last run stopped. No job sets a watermark, so late data is never dropped.
    """

    # Streaming input tables, mapped to the columns the job needs.
    inputs: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.output_dir = output_dir
        self._tables: dict[str, VersionedTable] = {}

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers keyed by query name, given one stream per input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def input_schema(self, table: str) -> StructType:
        """Return the declared schema used to read an input table's files."""
        return get_declared_schema(table, self.inputs[table])

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval` such as '1 minute', or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.output_dir}/checkpoints/{name}")
            .start()
            for name, writer in self.writers(*map(self._stream, self.inputs)).items()
        ]

    def run(self, interval: str | None = None) -> None:
        """Start the job and await termination. If any query fails, stop all of them."""
        queries = self.start(interval)
        try:
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def output_table(self, name: str) -> VersionedTable:
        """Return a versioned table that each micro-batch overwrites in full."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.output_dir}/{name}")
        return self._tables[name]

    def divisions(self) -> dict[str, Column]:
        """Return the season partition column for each table in `divided_tables`."""
        return {}

    @cached_property
    def divided_tables(self) -> TableGroup:
        """Partitioned tables that grow with the input; a batch touches only its own seasons."""
        return TableGroup(self.spark, self.output_dir, **self.divisions())

    def changes(self, batch_df: DataFrame) -> dict[str, PartitionOverwrite]:
        """Return the partition overwrites to apply to `divided_tables` for a micro-batch."""
        return {}

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's `changes` atomically, skipping batches already committed."""
        if not self.divided_tables.has_batch(batch_id):
            with temporary_workspace(self.spark):
                self.divided_tables.commit(self.changes(batch_df), batch_id)

    def appender(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a Parquet append writer. Spark's file sink log makes batch retries idempotent."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/{name}"
        )

    def appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the rows that an `appender` has committed so far."""
        return self.spark.read.schema(schema).parquet(f"{self.output_dir}/{name}")

    def _stream(self, table: str) -> DataFrame:
        fs = FileSystem(self.spark, self.inbox)
        input_dir = f"{self.inbox}/{table}"
        if not fs.is_folder(self.inbox):
            raise ExtractError(f"There is no inbox at {self.inbox}")
        # Create the directory up front, as the table's first file may arrive after the job starts.
        fs.make_folder(input_dir)
        reader = self.spark.readStream.schema(self.input_schema(table))
        return reader.options(**SOURCE_OPTIONS).parquet(input_dir)
