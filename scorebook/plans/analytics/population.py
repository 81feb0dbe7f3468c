"""Approximate distinct player counts from persisted, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sources.tables import Source, read_table
from scorebook.workspace import make_unique_path

# HyperLogLog with 2^14 registers, for a standard error of 0.8%.
REGISTER_BITS = 14


def player_summaries(appearances: DataFrame) -> DataFrame:
    """Return the `row_count` and a HyperLogLog `sketch` of player ids per league and season."""
    # Hash the id first: the sketch ignores empty strings, which count as ids here.
    sketch = F.hll_sketch_agg(F.xxhash64("playerid"), REGISTER_BITS)
    return (
        appearances.filter(all_not_null("playerid", "yearid", "lgid"))
        .groupBy("lgid", "yearid")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into a league-by-decade cube of row counts and estimated distinct players."""
    grain = (
        F.when(all_not_null("lgid", "decade"), "league_decade")
        .when(all_not_null("lgid"), "league")
        .when(all_not_null("decade"), "decade")
        .otherwise("all")
    )
    approx_player_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        summaries.withColumn(
            "decade", F.try_subtract("yearid", F.pmod("yearid", F.lit(10)))
        )
        .cube("lgid", "decade")
        .agg(
            F.sum("row_count").alias("row_count"), approx_player_count.alias("players")
        )
        .select(grain.alias("grain"), "lgid", "decade", "row_count", "players")
    )


def approx_distinct_players(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one summary per league and season, and estimate all player counts from these alone.

    Exact distinct counts per season are not additive, since players span seasons and leagues.
    Sketches can be merged, with an error of about 1%.
    """
    path = f"{output_dir or make_unique_path(spark, 'population')}/player_summaries"
    summaries = player_summaries(read_table(spark, source, "appearances"))
    return combine_summaries(VersionedTable(spark, path).commit(summaries))
