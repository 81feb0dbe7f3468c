"""Find the pitchers with the most similar career statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    has_era_inputs,
    has_valid_player_id,
    per_nine_innings,
)
from scorebook.functions.expressions import all_not_null
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.sources.tables import Source, read_table

MIN_CAREER_OUTS = 1000
NUM_NEIGHBOURS = 5
RATE_COLUMNS = ("er", "bb", "so")


def compute_career_rates(pitching: DataFrame) -> DataFrame:
    """Compute career earned runs, walks and strikeouts per nine innings.

    Only pitchers with at least `MIN_CAREER_OUTS` outs qualify.
    """
    outs = F.sum("ipouts")
    return (
        pitching.filter(
            has_valid_player_id() & has_era_inputs() & all_not_null(*RATE_COLUMNS)
        )
        .groupBy("playerid")
        .agg(
            outs.alias("outs"),
            *(per_nine_innings(F.sum(rate), outs).alias(rate) for rate in RATE_COLUMNS)
        )
        .filter(F.col("outs") >= MIN_CAREER_OUTS)
    )


def similar_pitchers(spark: SparkSession, source: Source) -> DataFrame:
    """Find five approximate nearest neighbours by career rates for each qualifying pitcher.

    They serve as comparables for salary and induction. The search may occasionally miss a closer
    pitcher, but every reported `distance` is exact.
    """
    rates = compute_career_rates(read_table(spark, source, "pitching"))
    neighbours = nearest_neighbours(rates, "playerid", RATE_COLUMNS, NUM_NEIGHBOURS)
    return neighbours.withColumnRenamed("neighbour", "similar_id")
