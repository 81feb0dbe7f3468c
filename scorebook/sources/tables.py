"""Source table schemas and readers for all supported source types."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.errors import DeclarationError, ExtractError
from scorebook.session import run_concurrently
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sinks.table_group import TableGroup
from scorebook.sources.database import Database


@dataclass(frozen=True)
class Overlay:
    """A source that overrides some tables of `base` with other `paths`, such as merge targets."""

    base: "Source"
    paths: Mapping[str, str]


# A directory with one `<table>.parquet` per table, a database, or DataFrames keyed by table name.
Source = str | PathLike | Database | Mapping[str, DataFrame] | Overlay

# Most rows describe a player's time with a team (in league `lgid`) during season `yearid`.
_PLAYER_TEAM_SEASON_DDL = "playerid string, yearid int, teamid string, lgid string"

# One row per stint (a player's nth period with a team in a season): wins, losses, games, outs
# pitched, earned runs, walks, strikeouts and earned run average.
_PITCHING_DDL = f"{_PLAYER_TEAM_SEASON_DDL}, stint int, w int, l int, g int, ipouts int, er int, bb int, so int, era double"

SCHEMAS = {
    "salaries": f"{_PLAYER_TEAM_SEASON_DDL}, salary double",
    # Games played: total, as pitcher, as catcher, at each infield position, and in the outfield.
    "appearances": (
        f"{_PLAYER_TEAM_SEASON_DDL}, g_all int, g_p int, g_c int, g_1b int, g_2b int, g_3b int, g_ss int, g_of int"
    ),
    # One row per person and ballot, with the `ballots` cast and the `votes` received.
    "hall_of_fame": (
        "playerid string, yearid int, votedby string, ballots int, votes int, inducted string, "
        "category string, remark string"
    ),
    # One row per all-star game selection; `gp` is 1 if the player played.
    "allstar_full": f"{_PLAYER_TEAM_SEASON_DDL}, gamenum int, gp int",
    "pitching": _PITCHING_DDL,
    "pitching_post": f"{_PLAYER_TEAM_SEASON_DDL}, series string, w int, l int, g int, ipouts int, er int, era double",
    # Standings: the rank within the division `divid`, wins, losses and at-bats.
    "teams": (
        "teamid string, yearid int, lgid string, divid string, team_rank int, w int, l int, "
        "ab int, team_name string"
    ),
    # Change feed for pitching, with the full new row per change. Rows sharing an ID are duplicates.
    "pitching_feed": (
        "change_id bigint, changed_at timestamp_ntz, logged_at timestamp_ntz, op string, "
        f"{_PITCHING_DDL}"
    ),
    # Delivered CSV files, one per row. A corrected file has the same name and a new ID.
    "salary_files": "file_id bigint, file_name string, sent_at timestamp_ntz, csv_text string",
}

# Natural key of each statistics table. The source does not enforce these keys.
NATURAL_KEYS = {
    "salaries": ("playerid", "yearid", "teamid"),
    "appearances": ("playerid", "yearid", "teamid"),
    "hall_of_fame": ("playerid", "yearid", "votedby"),
    "allstar_full": ("playerid", "yearid", "gamenum"),
    "pitching": ("playerid", "yearid", "teamid", "stint"),
    "pitching_post": ("playerid", "yearid", "teamid", "series"),
    "teams": ("teamid", "yearid"),
}

STATISTICS_TABLES = tuple(NATURAL_KEYS)
PLAYER_TABLES = tuple(table for table, key in NATURAL_KEYS.items() if "playerid" in key)

PLAYER_SEASON_KEY = ("playerid", "yearid")
TEAM_SEASON_KEY = ("teamid", "yearid")


def get_declared_schema(table: str, columns: Sequence[str] | None = None) -> StructType:
    """Return the schema of a source table, optionally limited to `columns`."""
    if table not in SCHEMAS:
        raise DeclarationError(
            f"{table!r} is not one of the source tables {list(SCHEMAS)}"
        )
    schema = StructType.fromDDL(SCHEMAS[table])
    return schema if columns is None else StructType([schema[name] for name in columns])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table. Later projections and filters are pushed down to the file or database scan."""
    if isinstance(source, Overlay):
        if table in source.paths:
            return read_parquet(spark, source.paths[table])
        return read_table(spark, source.base, table)
    if isinstance(source, Database):
        return source.read_table(spark, table)
    if isinstance(source, Mapping):
        if table not in source:
            raise ExtractError(f"No table {table!r} among {sorted(source)}")
        return source[table]
    return read_parquet(spark, f"{source}/{table}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path, or the latest version of a `VersionedTable` or `TableGroup` table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        parent_dir, name = posixpath.split(path.rstrip("/"))
        group = TableGroup(spark, parent_dir or ".")
        versioned_table = VersionedTable(spark, path)
        if group.has(name):
            return group.read(name)
        if versioned_table.version() < 0:
            raise ExtractError(f"No readable table at {path}") from error
        return versioned_table.read()


def read_tables(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    return dict(
        zip(tables, run_concurrently(spark, partial(read_table, spark, source), tables))
    )
