"""Destinations for published tables: single CSV files, or CSV directories in an object store."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.errors import MissingPathError
from scorebook.filesystem import FileSystem
from scorebook.functions.expressions import column_named
from scorebook.sinks.csv_files import (
    read_csv,
    read_csv_file,
    write_csv_file,
    write_csv_folder,
)
from scorebook.sinks.failures import writing_to


@dataclass(frozen=True)
class Folder:
    """A directory with one CSV file per table, created if missing. Other files are preserved."""

    location: str

    def write(self, df: DataFrame, name: str, order: Sequence[str] = ()) -> str:
        """Write or overwrite the file `name`, and return its path."""
        return write_csv_file(df, self.location, name, order)

    def read(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read the file `name`, which must match `schema`."""
        return read_csv_file(spark, f"{self.location}/{name}", schema)


@dataclass(frozen=True)
class Bucket:
    """An existing base location, such as `s3a://reports/baseball`; any folder can stand in.

    `endpoint` names an S3-compatible service. Without keys, the session's own credentials apply.
    """

    location: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def storage_options(self) -> dict[str, str]:
        """Return the Hadoop options scoped to this bucket's reads and writes."""
        options = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": "true" if self.endpoint else None,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
        }
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        # Disable the filesystem cache, since a cached client would keep its original credentials.
        return {**overrides, "fs.s3a.impl.disable.cache": "true"} if overrides else {}

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, order: Sequence[str] = ()) -> str:
        """Write or overwrite the directory `name`, and return its path."""
        path = self.path(name)
        options = self.storage_options()
        with writing_to(path):
            if not FileSystem(df.sparkSession, self.location, options).exists(
                self.location
            ):
                raise MissingPathError(
                    f"Cannot write {path}: {self.location} does not exist"
                )
        output_df = df.orderBy(*map(column_named, order)) if order else df
        write_csv_folder(output_df, path, options)
        return path

    def read(
        self, spark: SparkSession, name: str, schema: StructType | str
    ) -> DataFrame:
        """Read the directory `name`, which must match `schema`."""
        return read_csv(spark, self.path(name), schema, self.storage_options())


Destination = Folder | Bucket
