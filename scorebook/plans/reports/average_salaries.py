"""AverageSalaries: the mean salary of infielders and of pitchers per season.

Each appearances row has at most one role. A salary counts once for every row with a role for the
same player and season, regardless of team, so a traded player can count twice and in both roles.
To avoid a many-to-many join, a player's salary total is multiplied by the number of such rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    FIELDING,
    INFIELD_POSITIONS,
    PITCHING,
    classify_role,
)
from scorebook.functions.expressions import sum_columns, all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.plans.reports.report import Report
from scorebook.sources.extracts import APPEARANCES, SALARIES
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source


def with_role(appearances: DataFrame) -> DataFrame:
    """Return each row's player, season and `role`, which is null if any infield count is null."""
    infield_games = sum_columns(
        F.col(position).cast("bigint") for position in INFIELD_POSITIONS
    )
    return appearances.select(
        *PLAYER_SEASON_KEY, classify_role(F.col("g_p"), infield_games).alias("role")
    )


def select_role_rows(appearances: DataFrame) -> DataFrame:
    """Return the appearances rows with a non-null join key and role."""
    return with_role(appearances).filter(all_not_null(*PLAYER_SEASON_KEY, "role"))


def select_salary_rows(salaries: DataFrame) -> DataFrame:
    """Return the salaries rows with a non-null join key."""
    joinable = salaries.filter(all_not_null(*PLAYER_SEASON_KEY))
    return joinable.select(*PLAYER_SEASON_KEY, "salary", F.lit(True).alias("is_salary"))


def role_count_exprs() -> list[Column]:
    """Return aggregates that count a player season's `select_role_rows` output by role."""
    return [
        F.count_if(F.col("role") == FIELDING).alias("fielding_rows"),
        F.count_if(F.col("role") == PITCHING).alias("pitching_rows"),
    ]


def salary_total_exprs() -> list[Column]:
    """Return aggregates that sum and count a player season's `select_salary_rows` output."""
    return [
        F.count("is_salary").alias("salary_rows"),
        F.sum(F.col("salary").cast("double")).alias("salary_total"),
        F.count("salary").alias("salary_count"),
    ]


def join_salaries_with_roles(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return salary totals and role counts for each player season with rows on both sides."""
    return (
        union_by_name(select_salary_rows(salaries), select_role_rows(appearances))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*salary_total_exprs(), *role_count_exprs())
        .filter("salary_rows > 0 AND fielding_rows + pitching_rows > 0")
    )


def compute_season_totals(joined: DataFrame) -> DataFrame:
    """Compute the salary-appearance pair count and total salary per season and role.

    Totals are additive across batches.
    """
    # Count pairs as doubles, since a single skewed key can overflow a bigint.
    total = F.col("salary_total")
    count = F.col("salary_count").cast("double")
    return joined.groupBy("yearid").agg(
        F.sum(total * F.col("fielding_rows")).alias("fielding_total"),
        F.sum(count * F.col("fielding_rows")).alias("fielding_pairs"),
        F.sum(total * F.col("pitching_rows")).alias("pitching_total"),
        F.sum(count * F.col("pitching_rows")).alias("pitching_pairs"),
    )


def compute_averages_from_totals(totals: DataFrame) -> DataFrame:
    """Build the report rows from the output of `compute_season_totals`."""
    return totals.select(
        F.col("yearid").cast("int").alias("Year"),
        F.try_divide("fielding_total", "fielding_pairs").alias(FIELDING),
        F.try_divide("pitching_total", "pitching_pairs").alias(PITCHING),
    )


def average_salaries(salaries: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per season with a matched pair; a role without a salary has a null mean."""
    return compute_averages_from_totals(
        compute_season_totals(join_salaries_with_roles(salaries, appearances))
    )


AVERAGE_SALARIES = Report(
    "AverageSalaries", (SALARIES, APPEARANCES), average_salaries, order=("Year",)
)


def average_salaries_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean salary per season and role; return the rows even if validation fails."""
    return AVERAGE_SALARIES.run(spark, source, output_dir).rows
