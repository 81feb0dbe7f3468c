"""Forecast a player's salary for the next season."""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    career_window,
    has_valid_player_id,
    weighted_era,
)
from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.plans.analytics.seasons import (
    read_valid_salaries,
    season_salary_expr,
    read_pitching_workload,
)
from scorebook.plans.models.forecasting import forecast_change
from scorebook.sources.extracts import ALLSTAR_GAMES
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_table


def build_salary_history(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate salary, games, outs, ERA and all-star status per player and season.

    Only seasons with a salary and a valid player ID are included.
    """
    stats = union_by_name(
        read_valid_salaries(spark, source),
        read_table(spark, source, "appearances").select(*PLAYER_SEASON_KEY, "g_all"),
        read_pitching_workload(spark, source),
        ALLSTAR_GAMES.read(spark, source).withColumn("is_allstar", F.lit(1)),
    )
    return (
        stats.filter(has_valid_player_id())
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            season_salary_expr(),
            F.sum("g_all").alias("games"),
            F.sum("ipouts").alias("outs"),
            weighted_era().alias("era"),
            F.zeroifnull(F.max("is_allstar")).alias("is_allstar"),
        )
        .filter(all_not_null("pay"))
    )


def build_salary_features() -> dict[str, Column]:
    """Build end-of-season feature expressions over the output of `build_salary_history`."""
    window, log_pay = career_window(), F.ln("pay")
    season_count = F.count("*").over(window)
    return {
        "log_pay": log_pay,
        "usual_log_pay": F.avg(log_pay).over(window),
        "last_raise": F.zeroifnull(log_pay - F.lag(log_pay).over(window)),
        "experience": F.ln(season_count),
        "is_newcomer": (season_count == 1).cast("int"),
        "log_games": F.log1p(F.greatest("games", F.lit(0))),
        "log_outs": F.log1p(F.greatest("outs", F.lit(0))),
        "log_era": F.log1p(F.greatest("era", F.lit(0))),
        "is_pitcher": all_not_null("outs").cast("int"),
        "was_allstar": F.col("is_allstar"),
        "allstar_share": F.avg("is_allstar").over(window),
    }


def salary_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict salary for the three latest seasons from prior salary, games and all-star status.

    Each sample is a salaried season that immediately follows another. The target is the change in
    log salary, so predictions are always positive and top earners don't dominate the fit.
    """
    features = build_salary_features()
    samples = (
        build_salary_history(spark, source)
        .withColumns(
            {
                **features,
                "next": F.lead(F.struct("yearid", "pay")).over(career_window()),
            }
        )
        .filter(F.col("next.yearid") - 1 == F.col("yearid"))
        .withColumnRenamed("pay", "previous_pay")
        .select("playerid", "next.yearid", "next.pay", "previous_pay", *features)
        .withColumn("change", F.ln("pay") - F.ln("previous_pay"))
    )
    # Clamp to the positive range of a double; this only affects values that overflow or underflow.
    predicted = F.col("previous_pay") * F.exp("predicted_change")
    predicted = F.least(
        F.greatest(predicted, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    )
    return forecast_change(samples, list(features)).select(
        *PLAYER_SEASON_KEY, "pay", "previous_pay", predicted.alias("predicted_pay")
    )
