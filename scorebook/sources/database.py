"""JDBC source with parallel reads and predicate pushdown."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scorebook.errors import (
    DatabaseConnectionError,
    EmptyExtractError,
    ExtractError,
    ScorebookError,
)
from scorebook.jvm import SPARK_ERRORS, class_names, iter_java_causes

# Table and column name mappings between this project and the statistics database.
TABLE_NAMES = {
    "salaries": "Salaries",
    "appearances": "Appearances",
    "hall_of_fame": "HallOfFame",
    "allstar_full": "AllstarFull",
    "pitching": "Pitching",
    "pitching_post": "PitchingPost",
    "teams": "Teams",
}
COLUMN_NAMES = {"rank": "team_rank"}

# SQLSTATE classes that indicate a query error: unsupported feature, cardinality, data, syntax.
QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42")


@dataclass(frozen=True)
class Database:
    """A JDBC source with its URL, credentials and read options.

    If `partitions` is greater than 1, that many connections each read a range of `split_by`; rows
    where it is null are included. `split_by` is an integer column, ideally indexed, or an
    expression in the database's SQL dialect. `table_splits` overrides it per table, e.g. with
    `CRC32(teamID)` when a single season is too large for one connection. `options` are passed to
    Spark's JDBC source unchanged.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    partitions: int = 1
    split_by: str = "yearID"
    table_splits: Mapping[str, str] = field(default_factory=dict)
    fetch_rows: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(
        default_factory=lambda: TABLE_NAMES, repr=False
    )

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a source table and normalize its column names to those the jobs use."""
        split_by = self.table_splits.get(table, self.split_by)
        df = self._read(spark, self.table_names.get(table, table), split_by)
        return df.toDF(
            *(COLUMN_NAMES.get(name.lower(), name.lower()) for name in df.columns)
        )

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Run a SELECT in the database's dialect; raise `EmptyExtractError` on an empty result."""
        df = self._read(spark, f"({query})", self.split_by)
        with _translate_jdbc_errors(query):
            if df.isEmpty():
                raise EmptyExtractError(f"No rows in {query}")
        return df

    def connection_options(self) -> dict[str, str]:
        """Return the Spark JDBC options for connecting to this database."""
        credentials = {"user": self.user, "password": self.password}
        properties = {
            name: value for name, value in credentials.items() if value is not None
        }
        if self.url.startswith("jdbc:mysql:"):
            # Without a cursor, MySQL ignores the fetch size and sends the full result set at once.
            properties["useCursorFetch"] = "true"
        return {
            "url": self.url,
            "fetchsize": str(self.fetch_rows),
            **properties,
            **self.options,
        }

    def _read(self, spark: SparkSession, relation: str, split_by: str) -> DataFrame:
        with _translate_jdbc_errors(relation):
            if self.partitions <= 1:
                return self._load(spark, f"{relation} whole")
            query = (
                f"(SELECT whole.*, {split_by} AS split_key FROM {relation} whole) keyed"
            )
            return self._load(spark, query, **self._split_options(spark, query)).drop(
                "split_key"
            )

    def _split_options(self, spark: SparkSession, query: str) -> dict[str, str | int]:
        bounds_query = (
            f"SELECT MIN(split_key) AS lowest, MAX(split_key) AS highest FROM {query}"
        )
        ((min_key, max_key),) = self._load(spark, f"({bounds_query}) bounds").collect()
        if min_key is None:
            return {}
        return {
            "partitionColumn": "split_key",
            "lowerBound": int(min_key),
            "upperBound": int(max_key) + 1,
            "numPartitions": self.partitions,
        }

    def _load(
        self, spark: SparkSession, relation: str, **options: str | int
    ) -> DataFrame:
        jdbc_options = {**self.connection_options(), **options, "dbtable": relation}
        return spark.read.format("jdbc").options(**jdbc_options).load()


@contextmanager
def fetching(what: str) -> Iterator[None]:
    """Translate database errors from an action that reads `what`; re-raise all other errors."""
    try:
        yield
    except SPARK_ERRORS as error:
        if not any(
            "SQLException" in class_names(cause) for cause in iter_java_causes(error)
        ):
            raise
        raise _classify_jdbc_error(error, what) from error


@contextmanager
def _translate_jdbc_errors(relation: str) -> Iterator[None]:
    """Translate any Spark error raised in a block that only accesses the database."""
    try:
        yield
    except SPARK_ERRORS as error:
        raise _classify_jdbc_error(error, relation) from error


def _classify_jdbc_error(error: Exception, relation: str) -> ScorebookError:
    """Classify a failure as a query or connection error, including the query in the message."""
    # Report only codes for connection errors, as their messages may contain a URL with a password.
    error_codes = []
    for cause in iter_java_causes(error):
        sqlstate = cause.getSQLState() if "SQLException" in class_names(cause) else None
        if sqlstate and sqlstate.startswith(QUERY_ERROR_SQLSTATE_CLASSES):
            return ExtractError(f"Faulty query {relation}: {cause.getMessage()}")
        error_codes.append(
            f"SQLSTATE {sqlstate}" if sqlstate else cause.getClass().getSimpleName()
        )
    message = f"No database connection to read {relation} ({', '.join(error_codes)})"
    return DatabaseConnectionError(message)
