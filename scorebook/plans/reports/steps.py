"""Intermediate report results, for tracing an unexpected value back to its source rows.

Each job runs a report's own code up to a given step. The last job for each report returns its
draft: the full output, without validation or publishing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import FIELDING, PITCHING
from scorebook.plans.reports.average_salaries import (
    AVERAGE_SALARIES,
    join_salaries_with_roles,
    select_role_rows,
)
from scorebook.plans.reports.first_last_place import (
    FIRST_LAST_PLACE,
    filter_last_place_teams,
    compute_last_place_ranks,
)
from scorebook.plans.reports.hall_of_fame_pitchers import (
    HALL_OF_FAME_PITCHERS,
    aggregate_allstar_pitchers,
    induction_years,
)
from scorebook.plans.reports.top_ten_pitchers import (
    TOP_TEN_PITCHERS,
    select_top_pitchers,
    compute_pitcher_metrics,
    compute_team_totals,
)
from scorebook.sources.extracts import (
    ALLSTAR_GAMES,
    APPEARANCES,
    INDUCTIONS,
    PITCHING_ERA,
    POSTSEASON_RECORDS,
    RANKED_TEAMS,
    REGULAR_RECORDS,
    SALARIES,
)
from scorebook.sources.tables import Source


def salary_extract(spark: SparkSession, source: Source) -> DataFrame:
    """AverageSalaries: read the raw salary extract."""
    return SALARIES.read_required(spark, source)


def classified_appearances(spark: SparkSession, source: Source) -> DataFrame:
    """AverageSalaries: classify appearances by role, dropping those without one."""
    return select_role_rows(APPEARANCES.read(spark, source))


def salary_role_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """AverageSalaries: join salary totals with per-role row counts on player and season."""
    return join_salaries_with_roles(
        SALARIES.read(spark, source), APPEARANCES.read(spark, source)
    )


def salary_by_season_and_role(spark: SparkSession, source: Source) -> DataFrame:
    """AverageSalaries: average salaries by season and role, and count the `pairs` with a salary."""
    role_structs = [
        F.struct(
            F.lit(role).alias("role"), F.col(f"{role.lower()}_rows").alias("times")
        )
        for role in (FIELDING, PITCHING)
    ]
    pair_count, total = (
        F.sum(F.col("times") * F.col(f"salary_{stat}")) for stat in ("count", "total")
    )
    return (
        salary_role_pairs(spark, source)
        .select("*", F.inline(F.array(*role_structs)))
        .filter(F.col("times") > 0)
        .groupBy("yearid", "role")
        .agg(pair_count.alias("pairs"), F.try_divide(total, pair_count).alias("salary"))
    )


def average_salaries_draft(spark: SparkSession, source: Source) -> DataFrame:
    """AverageSalaries: compute the draft, with one column per role."""
    return AVERAGE_SALARIES.compute(spark, source)


def induction_extract(spark: SparkSession, source: Source) -> DataFrame:
    """HallOfFameAllStarPitchers: read the ballots that resulted in an induction."""
    return INDUCTIONS.read_required(spark, source)


def first_inductions(spark: SparkSession, source: Source) -> DataFrame:
    """HallOfFameAllStarPitchers: return first induction years, including those of non-pitchers."""
    return induction_years(INDUCTIONS.read(spark, source))


def allstar_pitcher_totals(spark: SparkSession, source: Source) -> DataFrame:
    """HallOfFameAllStarPitchers: aggregate games and ERA per all-star pitcher, inducted or not."""
    return aggregate_allstar_pitchers(
        ALLSTAR_GAMES.read(spark, source), PITCHING_ERA.read(spark, source)
    )


def hall_of_fame_pitchers_draft(spark: SparkSession, source: Source) -> DataFrame:
    """HallOfFameAllStarPitchers: compute the draft, limited to inducted all-star pitchers."""
    return HALL_OF_FAME_PITCHERS.compute(spark, source)


def postseason_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Pitching: read the post-season rows with non-null ERA, wins and losses."""
    return POSTSEASON_RECORDS.read_required(spark, source)


def postseason_team_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Pitching: return each pitcher's totals for teams with both regular and post-season rows."""
    return _load_team_totals(spark, source).filter("regular_rows > 0 AND post_rows > 0")


def _load_team_totals(spark: SparkSession, source: Source) -> DataFrame:
    return compute_team_totals(
        REGULAR_RECORDS.read(spark, source), POSTSEASON_RECORDS.read(spark, source)
    )


def contender_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Pitching: compute the metrics used to rank pitchers."""
    return compute_pitcher_metrics(_load_team_totals(spark, source))


def chosen_pitchers(spark: SparkSession, source: Source) -> DataFrame:
    """Pitching: return each season's top ten with their individual metrics, before averaging."""
    return select_top_pitchers(contender_figures(spark, source))


def top_ten_pitchers_draft(spark: SparkSession, source: Source) -> DataFrame:
    """Pitching: compute the draft, with the season's top-ten averages on each pitcher's row."""
    return TOP_TEN_PITCHERS.compute(spark, source)


def standings_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Rankings: read the teams with non-null rank and at-bats."""
    return RANKED_TEAMS.read_required(spark, source)


def last_place_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rankings: compute the last-place rank for each season."""
    return compute_last_place_ranks(RANKED_TEAMS.read(spark, source))


def last_place_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Rankings: return the last-place teams for each season."""
    return filter_last_place_teams(RANKED_TEAMS.read(spark, source)).select(
        *RANKED_TEAMS.columns
    )


def first_last_place_draft(spark: SparkSession, source: Source) -> DataFrame:
    """Rankings: compute the draft, with both first-place and last-place teams."""
    return FIRST_LAST_PLACE.compute(spark, source)
