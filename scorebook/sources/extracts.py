"""Extracts that select only the columns and rows a report needs from a source table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.errors import DatabaseConnectionError, EmptyExtractError, ExtractError
from scorebook.functions.baseball import INFIELD_POSITIONS
from scorebook.sources.database import fetching
from scorebook.sources.tables import (
    PLAYER_SEASON_KEY,
    Source,
    get_declared_schema,
    read_table,
)


@dataclass(frozen=True)
class Extract:
    """A selection of `columns` from `table`, filtered by the SQL predicate `condition`."""

    name: str
    table: str
    columns: tuple[str, ...]
    condition: str = "true"

    def __str__(self) -> str:
        query = (
            f"SELECT {', '.join(self.columns)} FROM {self.table} WHERE {self.condition}"
        )
        return f"extract {self.name!r} ({query})"

    def matches(self) -> Column:
        """Return the extract's filter condition as a boolean column."""
        return F.expr(self.condition)

    def take_from(self, source_df: DataFrame) -> DataFrame:
        """Apply the filter and projection to an existing batch or streaming DataFrame."""
        return source_df.filter(self.matches()).select(*self.columns)

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the extract with column pruning and predicate pushdown."""
        return self._open(spark, source)[1]

    def read_required(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the extract, raising `EmptyExtractError` if it has no rows."""
        df = self.read(spark, source)
        with fetching(str(self)):
            if df.isEmpty():
                raise EmptyExtractError(f"No rows in {self}")
        return df

    @contextmanager
    def reading(self, spark: SparkSession, source: Source) -> Iterator[DataFrame]:
        """Yield the extract, adding its name to any database error raised inside the block."""
        with fetching(str(self)):
            yield self.read(spark, source)

    def size(self, spark: SparkSession, source: Source) -> DataFrame:
        """Return one row with the total (`source_rows`) and matching (`extract_rows`) counts."""
        source_df, _ = self._open(spark, source)
        return source_df.agg(
            F.count("*").alias("source_rows"),
            F.count_if(self.matches()).alias("extract_rows"),
        )

    def _open(self, spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
        """Return the full table and the extract, adding the extract's name to read errors."""
        try:
            source_df = read_table(spark, source, self.table)
            return source_df, self.take_from(source_df)
        except (AnalysisException, ExtractError) as error:
            raise ExtractError(
                f"Cannot read {self}: {str(error).splitlines()[0]}"
            ) from error
        except DatabaseConnectionError as error:
            raise DatabaseConnectionError(f"Cannot read {self}: {error}") from error


def build_full_extract(table: str) -> Extract:
    """Build an extract of all rows and all declared columns of a source table."""
    return Extract(table, table, tuple(get_declared_schema(table).names))


_RECORD_COLUMNS = ("yearid", "playerid", "teamid", "era", "w", "l")
_HAS_RECORD = "era IS NOT NULL AND w IS NOT NULL AND l IS NOT NULL"
_STANDING_COLUMNS = ("teamid", "yearid", "team_rank", "ab")
_HAS_STANDING = "team_rank IS NOT NULL AND ab IS NOT NULL"
# The equality is pushed down to the database, whose collation may ignore case and padding. The
# RLIKE runs in Spark and enforces an exact match.
_IS_INDUCTED = r"inducted = 'Y' AND inducted RLIKE r'\AY\z'"

SALARIES = Extract("salaries", "salaries", (*PLAYER_SEASON_KEY, "salary"))
APPEARANCES = Extract(
    "appearances", "appearances", (*PLAYER_SEASON_KEY, *INFIELD_POSITIONS, "g_p")
)
INDUCTIONS = Extract("inductions", "hall_of_fame", PLAYER_SEASON_KEY, _IS_INDUCTED)
ALLSTAR_GAMES = Extract("allstar_games", "allstar_full", PLAYER_SEASON_KEY, "gp = 1")
PITCHING_ERA = Extract("pitching", "pitching", (*PLAYER_SEASON_KEY, "era"))
REGULAR_RECORDS = Extract("pitching_complete", "pitching", _RECORD_COLUMNS, _HAS_RECORD)
POSTSEASON_RECORDS = Extract(
    "post_complete", "pitching_post", _RECORD_COLUMNS, _HAS_RECORD
)
RANKED_TEAMS = Extract("teams_ranked", "teams", _STANDING_COLUMNS, _HAS_STANDING)
