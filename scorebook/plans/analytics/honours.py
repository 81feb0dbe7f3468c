"""All-star and Hall of Fame analytics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import career_window
from scorebook.functions.expressions import all_not_null, sum_if
from scorebook.plans.reports.hall_of_fame_pitchers import aggregate_allstar_seasons
from scorebook.sources.extracts import ALLSTAR_GAMES, INDUCTIONS, PITCHING_ERA
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_table


def allstar_against_other_years(spark: SparkSession, source: Source) -> DataFrame:
    """Compare ERA in all-star years and other years for every all-star pitcher, inducted or not.

    Each ERA is the unweighted mean over stints. Unlike in the Hall of Fame report, a second
    all-star game in a year adds no weight.
    """

    def mean_era(year_filter: Column) -> Column:
        return F.try_divide(
            sum_if(year_filter, "era_total"), sum_if(year_filter, "era_count")
        )

    is_allstar_year = F.col("games") > 0
    inductees = INDUCTIONS.read(spark, source).select(
        "playerid", F.lit(True).alias("inducted")
    )
    return (
        aggregate_allstar_seasons(
            ALLSTAR_GAMES.read(spark, source), PITCHING_ERA.read(spark, source)
        )
        .filter(F.col("era_count") > 0)
        .groupBy("playerid")
        .agg(
            F.count_if(is_allstar_year).alias("star_years"),
            F.count_if(~is_allstar_year).alias("other_years"),
            mean_era(is_allstar_year).alias("star_era"),
            mean_era(~is_allstar_year).alias("other_era"),
        )
        .filter(F.col("star_years") > 0)
        .join(inductees.distinct(), "playerid", "left")
        .fillna({"inducted": False})
    )


def allstar_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive seasons in which a player played an all-star game.

    A single season counts as a streak. `games` can exceed `seasons`, as some seasons have two.
    """
    # Gaps and islands: the year minus the row number is constant within a streak.
    streak_id = F.col("yearid").cast("bigint") - F.row_number().over(career_window())
    return (
        ALLSTAR_GAMES.read(spark, source)
        .filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.count("*").alias("games"))
        .withColumn("streak", streak_id)
        .groupBy("playerid", "streak")
        .agg(
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            F.count("*").alias("seasons"),
            F.sum("games").alias("games"),
        )
        .drop("streak")
    )


def hall_of_fame_ballot_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each candidate's ballot count, best vote share and years from last season to induction.

    `ballot_years` counts the years on a ballot up to the first induction, or all if never inducted.
    """
    vote_share = F.when(F.col("ballots") > 0, F.try_divide("votes", "ballots"))
    candidates = (
        read_table(spark, source, "hall_of_fame")
        .filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy("playerid")
        .agg(
            F.collect_set("yearid").alias("years"),
            F.min(F.when(INDUCTIONS.matches(), F.col("yearid"))).alias(
                "induction_year"
            ),
            F.max(vote_share).alias("best_share"),
        )
    )
    appearances = read_table(spark, source, "appearances")
    last_seasons = appearances.groupBy("playerid").agg(
        F.max("yearid").alias("last_season")
    )
    ballot_years = F.filter(
        "years", lambda year: year <= F.coalesce("induction_year", year)
    )
    return candidates.join(last_seasons, "playerid", "left").select(
        "playerid",
        F.array_min("years").alias("first_ballot"),
        "induction_year",
        F.size(ballot_years).cast("bigint").alias("ballot_years"),
        "best_share",
        "last_season",
        F.try_subtract("induction_year", "last_season").alias("years_waited"),
    )
