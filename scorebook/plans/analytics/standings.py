"""Division-level standings, as opposed to the season-level standings in the Rankings report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.operators.joins import lookup_join, with_group_aggregates
from scorebook.plans.analytics.seasons import read_valid_salaries
from scorebook.session import call_concurrently
from scorebook.sources.tables import TEAM_SEASON_KEY, Source, read_table
from scorebook.workspace import store

DIVISION_KEY = ("yearid", "lgid", "divid")


def compute_division_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate to one row per division and team, keeping the minimum rank and maximum at-bats.

    `is_first` and `is_last` may both be true; `division_teams` is the division's team count.
    """
    teams = store(
        read_table(spark, source, "teams")
        .filter(all_not_null(*DIVISION_KEY, "teamid", "team_rank", "ab"))
        .groupBy(*DIVISION_KEY, "teamid")
        .agg(F.min("team_rank").alias("team_rank"), F.max("ab").alias("ab"))
    )
    with_division_stats = with_group_aggregates(
        teams.rows,
        DIVISION_KEY,
        F.max("team_rank").alias("last_rank"),
        F.count("*").alias("division_teams"),
    )
    rank = F.col("team_rank")
    return with_division_stats.withColumns(
        {"is_first": rank == 1, "is_last": rank == F.col("last_rank")}
    )


def division_first_last_place(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first- and last-place teams, including ties, for every division of any size."""
    finishes = F.array(
        F.when(F.col("is_first"), "first"), F.when(F.col("is_last"), "last")
    )
    finish = F.explode(F.array_compact(finishes)).alias("finish")
    standings = compute_division_standings(spark, source)
    return standings.select(
        *DIVISION_KEY, "teamid", finish, "team_rank", "ab", "division_teams"
    )


def compute_team_payrolls(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `payroll` per team and season by summing each player's maximum salary on that team."""
    return (
        read_valid_salaries(spark, source, "teamid")
        .filter(all_not_null("teamid"))
        .groupBy(*TEAM_SEASON_KEY, "playerid")
        .agg(F.max("salary").alias("worth"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("worth").alias("payroll"))
    )


def first_last_place_payroll(spark: SparkSession, source: Source) -> DataFrame:
    """Compare payroll and at-bats of each season's first-place, last-place and other teams.

    A team that is both first and last counts as first. `mean_payroll` covers only teams with salary
    data (`paid_teams`), while `mean_ab` covers all teams.
    """
    standings, payrolls = call_concurrently(
        spark,
        lambda: compute_division_standings(spark, source),
        lambda: store(compute_team_payrolls(spark, source)),
    )
    finish = (
        F.when(F.col("is_first"), "first")
        .when(F.col("is_last"), "last")
        .otherwise("middle")
    )
    finishes = standings.select(*TEAM_SEASON_KEY, "ab", finish.alias("finish"))
    return (
        lookup_join(finishes, payrolls, TEAM_SEASON_KEY, "left")
        .groupBy("yearid", "finish")
        .agg(
            F.count("*").alias("team_count"),
            F.count("payroll").alias("paid_teams"),
            F.avg("payroll").alias("mean_payroll"),
            F.avg("ab").alias("mean_ab"),
        )
    )


def worst_to_first_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Find teams that went from last to first in their division, or vice versa, year over year.

    A team that is both first and last in a year counts as first.
    """
    team_window = Window.partitionBy("teamid").orderBy("yearid")
    is_consecutive_year = (
        F.lag("yearid").over(team_window) == F.col("yearid").cast("bigint") - 1
    )
    is_reversal = is_consecutive_year & (
        F.lag("is_first").over(team_window) != F.col("is_first")
    )
    direction = F.when(F.col("is_first"), "worst_to_first").otherwise("first_to_worst")
    return (
        compute_division_standings(spark, source)
        .filter("is_first OR is_last")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.bool_or("is_first").alias("is_first"))
        .select(*TEAM_SEASON_KEY, F.when(is_reversal, direction).alias("swing"))
        .filter(all_not_null("swing"))
    )
