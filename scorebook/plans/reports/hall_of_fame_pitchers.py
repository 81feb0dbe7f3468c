"""HallOfFameAllStarPitchers: all-star games, all-star ERA and induction year of inducted pitchers.

ERA is averaged over all pairs of an all-star game and a pitching row from the same season, so a
season with two games has double weight. The game count includes seasons without pitching rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import prefilter_by_lookup
from scorebook.plans.reports.report import Report
from scorebook.sources.extracts import ALLSTAR_GAMES, INDUCTIONS, PITCHING_ERA
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source
from scorebook.workspace import store


def induction_years(inductions: DataFrame) -> DataFrame:
    """Return each inductee's earliest `induction_year`, or null if all their years are null."""
    valid_inductions = inductions.filter(all_not_null("playerid"))
    return valid_inductions.groupBy("playerid").agg(
        F.min("yearid").alias("induction_year")
    )


def aggregate_allstar_seasons(games: DataFrame, pitching: DataFrame) -> DataFrame:
    """Aggregate all-star `games`, `stints` and ERA totals per player season in either table."""
    return (
        union_by_name(games.withColumn("is_game", F.lit(True)), pitching)
        .filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("is_game").alias("games"),
            F.count_if(F.isnull("is_game")).alias("stints"),
            F.sum(F.col("era").cast("double")).alias("era_total"),
            F.count("era").alias("era_count"),
        )
    )


def aggregate_allstar_pitchers(games: DataFrame, pitching: DataFrame) -> DataFrame:
    """Aggregate all-star `games` and `era` for players who pitched in an all-star season."""
    weight = F.col("games").cast("double")
    mean_era = F.try_divide(
        F.sum(weight * F.col("era_total")), F.sum(weight * F.col("era_count"))
    )
    return (
        aggregate_allstar_seasons(games, pitching)
        .filter(F.col("games") > 0)
        .groupBy("playerid")
        .agg(
            F.sum("games").alias("games"),
            mean_era.alias("era"),
            F.sum("stints").alias("stints"),
        )
        .filter(F.col("stints") > 0)
        .drop("stints")
    )


def hall_of_fame_pitchers(
    inductions: DataFrame, games: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Return one row per inductee of any category who pitched in one of their all-star seasons."""
    inductees = store(induction_years(inductions))
    games, pitching = (
        prefilter_by_lookup(df, inductees, ["playerid"]) for df in (games, pitching)
    )
    inducted_pitchers = aggregate_allstar_pitchers(games, pitching).join(
        inductees.broadcast_if_small(), "playerid"
    )
    return inducted_pitchers.select(
        F.col("playerid").cast("string").alias("Player"),
        F.col("era").alias("ERA"),
        F.col("games").alias("All_Star_Appearances"),
        F.col("induction_year").cast("int").alias("Hall_of_Fame_Induction_Year"),
    )


HALL_OF_FAME_PITCHERS = Report(
    "HallOfFameAllStarPitchers",
    (INDUCTIONS, ALLSTAR_GAMES, PITCHING_ERA),
    hall_of_fame_pitchers,
    headings={
        "All_Star_Appearances": "# All Star Appearances",
        "Hall_of_Fame_Induction_Year": "Hall of Fame Induction Year",
    },
)


def hall_of_fame_pitchers_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the inducted all-star pitchers; return the rows even if validation fails."""
    return HALL_OF_FAME_PITCHERS.run(spark, source, output_dir).rows
