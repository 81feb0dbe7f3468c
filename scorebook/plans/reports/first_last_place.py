"""Rankings: each season's first- and last-place teams with their at-bats.

First place is rank 1 in any division. Last place is the season's maximum rank across divisions,
so only the largest divisions have one; `division_first_last_place` covers the others. If a
season's maximum rank is 1, its teams are listed twice and the duplicate key check blocks
publication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.plans.reports.report import Report
from scorebook.sources.extracts import RANKED_TEAMS
from scorebook.sources.tables import Source
from scorebook.workspace import store


def filter_first_place_teams(teams: DataFrame) -> DataFrame:
    """Return the division winners."""
    return teams.filter(F.col("team_rank") == 1)


def compute_last_place_ranks(teams: DataFrame) -> DataFrame:
    """Return the maximum `team_rank` for each season."""
    return teams.groupBy("yearid").agg(F.max("team_rank").alias("team_rank"))


def filter_last_place_teams(teams: DataFrame) -> DataFrame:
    """Return the teams at their season's maximum rank, without shuffling `teams`."""
    return lookup_join(
        teams,
        store(compute_last_place_ranks(teams)),
        ["yearid", "team_rank"],
        "left_semi",
    )


def build_report_rows(first_place: DataFrame, last_place: DataFrame) -> DataFrame:
    """Union the first- and last-place teams and project them to the report schema."""
    return first_place.unionByName(last_place).select(
        F.col("teamid").cast("string").alias("Team_ID"),
        F.col("yearid").cast("int").alias("Year"),
        F.col("team_rank").cast("int").alias("Rank"),
        F.col("ab").cast("int").alias("At_Bats"),
    )


def first_last_place(teams: DataFrame) -> DataFrame:
    """Build the report from teams with non-null rank and at-bats, keeping ties and duplicates."""
    return build_report_rows(
        filter_first_place_teams(teams), filter_last_place_teams(teams)
    )


FIRST_LAST_PLACE = Report(
    "Rankings",
    (RANKED_TEAMS,),
    first_last_place,
    headings={"Team_ID": "Team ID", "At_Bats": "At Bats"},
)


def first_last_place_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the first- and last-place teams; return the rows even if validation fails."""
    return FIRST_LAST_PLACE.run(spark, source, output_dir).rows
