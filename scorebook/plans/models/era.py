"""Forecast a pitcher's ERA for the next season."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    FULL_SEASON_OUTS,
    career_window,
    has_valid_player_id,
    per_nine_innings,
)
from scorebook.plans.analytics.seasons import read_pitching_workload
from scorebook.plans.models.forecasting import forecast_change
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source

# Number of career outs at which a pitcher's own record gets a weight of 0.5.
SHRINKAGE_PRIOR_OUTS = 500


def build_era_features() -> dict[str, Column]:
    """Build feature expressions for a pitcher as of the end of each season."""
    window = career_window()
    outs = F.sum("ipouts").over(window)
    career_era = per_nine_innings(F.sum("er").over(window), outs)
    career_weight = outs / (outs + SHRINKAGE_PRIOR_OUTS)
    return {
        "previous_era": F.col("era"),
        "career_era": career_era,
        "career_walks": per_nine_innings(F.sum("bb").over(window), outs),
        "career_strikeouts": per_nine_innings(F.sum("so").over(window), outs),
        "trust": career_weight,
        "trusted_era": career_weight * career_era,
    }


def next_season_era_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict ERA for the three latest seasons from each pitcher's prior career statistics.

    Each sample is a full season that immediately follows another full season.
    """
    features = build_era_features()
    next_season = F.lead(F.struct("yearid", "ipouts", "era")).over(career_window())
    is_consecutive = F.col("next.yearid") - 1 == F.col("yearid")
    samples = (
        read_pitching_workload(spark, source, "bb", "so")
        .filter(has_valid_player_id())
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("ipouts", "er", "bb", "so")
            )
        )
        .withColumn("era", per_nine_innings(F.col("er"), F.col("ipouts")))
        .withColumns({**features, "next": next_season})
        .filter(is_consecutive & (F.least("ipouts", "next.ipouts") >= FULL_SEASON_OUTS))
        .select("playerid", "next.yearid", "next.era", *features)
        .withColumn("change", F.col("era") - F.col("previous_era"))
    )
    predicted = F.col("previous_era") + F.col("predicted_change")
    return forecast_change(samples, list(features)).select(
        *PLAYER_SEASON_KEY, "era", "previous_era", predicted.alias("predicted_era")
    )
