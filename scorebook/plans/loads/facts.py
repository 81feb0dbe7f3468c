"""Denormalized player-season fact table, so analysts don't have to join all seven sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import lookup_join
from scorebook.plans.reports.first_last_place import filter_first_place_teams
from scorebook.plans.reports.hall_of_fame_pitchers import induction_years
from scorebook.quality.checks import enforce_contract
from scorebook.quality.declarations import TableContract
from scorebook.session import run_concurrently
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sources.extracts import ALLSTAR_GAMES, INDUCTIONS
from scorebook.sources.tables import (
    PLAYER_SEASON_KEY,
    STATISTICS_TABLES,
    TEAM_SEASON_KEY,
    Source,
    read_tables,
)
from scorebook.workspace import make_unique_path, store

FACT_KEY_CONTRACT = TableContract(
    "PlayerSeasonFacts", {"playerid": "string", "yearid": "int"}, PLAYER_SEASON_KEY
)


def season_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per player and season. The sources are unioned to avoid join fan-out."""
    tables = read_tables(spark, source, STATISTICS_TABLES)
    winners_df = filter_first_place_teams(tables["teams"]).select(
        *TEAM_SEASON_KEY, F.lit(True).alias("won_division")
    )
    inductees_df = induction_years(INDUCTIONS.take_from(tables["hall_of_fame"]))
    winner_lookup, inductee_lookup = run_concurrently(
        spark, store, [winners_df.distinct(), inductees_df]
    )

    appearances_df = tables["appearances"].select("playerid", *TEAM_SEASON_KEY, "g_all")
    combined_df = union_by_name(
        lookup_join(appearances_df, winner_lookup, TEAM_SEASON_KEY, "left").drop(
            "teamid"
        ),
        tables["salaries"].select(*PLAYER_SEASON_KEY, "salary"),
        tables["pitching"].select(
            *PLAYER_SEASON_KEY, F.col("era").alias("regular_era")
        ),
        tables["pitching_post"].select(
            *PLAYER_SEASON_KEY, F.col("era").alias("post_era")
        ),
        tables["allstar_full"].select(*PLAYER_SEASON_KEY, "gp"),
    )
    return (
        combined_df.filter(all_not_null(*PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.sum("g_all").alias("games"),
            F.max(F.when(F.col("salary") > 0, F.col("salary"))).alias("pay"),
            F.avg("regular_era").alias("regular_era"),
            F.avg("post_era").alias("post_era"),
            F.count_if(ALLSTAR_GAMES.matches()).alias("allstar_games"),
            (F.count("won_division") > 0).alias("on_first_place_team"),
        )
        .join(inductee_lookup.broadcast_if_small(), "playerid", "left")
    )


def player_season_facts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Commit games, salary, ERAs and honours per player and season after validating the key."""

    def check_key(facts_df: DataFrame) -> None:
        enforce_contract(facts_df.select(*PLAYER_SEASON_KEY), FACT_KEY_CONTRACT)

    table = VersionedTable(
        spark, f"{output_dir or make_unique_path(spark, 'facts')}/player_season_facts"
    )
    return table.commit(season_facts(spark, source), check_key)
