"""Salary and role, aggregated to one row per player and season.

`pay` is the season's maximum positive salary. The role is derived from games summed across all of
the player's teams, unlike in the average-salary report, which classifies each row independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    INFIELD_POSITIONS,
    OTHER,
    has_era_inputs,
    classify_role,
)
from scorebook.functions.expressions import sum_columns, all_not_null
from scorebook.operators.grouping import balanced_aggregate, union_by_name
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_table


def read_valid_salaries(
    spark: SparkSession, source: Source, *extra_cols: str
) -> DataFrame:
    """Read each positive `salary` with a non-null player and season, plus any `extra_cols`."""
    return (
        read_table(spark, source, "salaries")
        .filter(all_not_null(*PLAYER_SEASON_KEY) & (F.col("salary") > 0))
        .select(*PLAYER_SEASON_KEY, "salary", *extra_cols)
    )


def read_game_counts(
    spark: SparkSession, source: Source, *extra_cols: str
) -> DataFrame:
    """Read `pitching_games` and `infield_games` per appearances row, treating null counts as 0."""
    infield_games = sum_columns(
        F.zeroifnull(name).cast("bigint") for name in INFIELD_POSITIONS
    )
    return (
        read_table(spark, source, "appearances")
        .filter(all_not_null(*PLAYER_SEASON_KEY))
        .select(
            *PLAYER_SEASON_KEY,
            F.zeroifnull("g_p").alias("pitching_games"),
            infield_games.alias("infield_games"),
            *extra_cols,
        )
    )


def read_pitching_workload(
    spark: SparkSession, source: Source, *extra_cols: str
) -> DataFrame:
    """Read earned runs (`er`) and outs (`ipouts`) for each regular-season stint that has both."""
    return (
        read_table(spark, source, "pitching")
        .filter(all_not_null(*PLAYER_SEASON_KEY) & has_era_inputs())
        .select(*PLAYER_SEASON_KEY, "er", "ipouts", *extra_cols)
    )


def season_salary_expr() -> Column:
    """Return the `pay` aggregate over a player-season's rows from `read_valid_salaries`."""
    return F.max("salary").alias("pay")


def season_role() -> Column:
    """Return the `season_role` aggregate over a player-season's rows from `read_game_counts`."""
    majority_role = classify_role(F.sum("pitching_games"), F.sum("infield_games"))
    return F.coalesce(majority_role, F.lit(OTHER)).alias("season_role")


def paid_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return `season_role` and `pay` for every player-season with a valid salary."""
    combined_df = union_by_name(
        read_valid_salaries(spark, source), read_game_counts(spark, source)
    )
    return balanced_aggregate(
        combined_df, PLAYER_SEASON_KEY, season_role(), season_salary_expr()
    ).filter(all_not_null("pay"))


def player_season_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each player-season by the majority of games across all of the player's teams.

    Ties go to Fielding. Without pitching or infield games, the role is Other.
    """
    return balanced_aggregate(
        read_game_counts(spark, source, "teamid"),
        PLAYER_SEASON_KEY,
        F.sum("pitching_games").alias("pitching_games"),
        F.sum("infield_games").alias("infield_games"),
        season_role(),
        F.count_distinct("teamid").alias("team_count"),
    )
