"""Evaluate the next-season forecasts on their holdout seasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.grouping import union_with_label
from scorebook.plans.models.era import next_season_era_model
from scorebook.plans.models.salary import salary_model
from scorebook.session import call_concurrently
from scorebook.sources.tables import Source


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each forecast's error with a naive previous-season baseline, per holdout season.

    Errors are RMSE, computed on a log scale for salary. An `error_ratio` near or above 1 means
    that the model no longer outperforms the baseline.
    """
    salary_df, era_df = call_concurrently(
        spark,
        lambda: salary_model(spark, source),
        lambda: next_season_era_model(spark, source),
    )
    errors = {
        "pay": _compute_forecast_errors(
            salary_df, F.ln("pay"), F.ln("previous_pay"), F.ln("predicted_pay")
        ),
        "era": _compute_forecast_errors(
            era_df, F.col("era"), F.col("previous_era"), F.col("predicted_era")
        ),
    }
    ratio = F.try_divide("model_error", "repeat_error")
    return union_with_label("forecast", errors).withColumn("error_ratio", ratio)


def _compute_forecast_errors(
    df: DataFrame, actual: Column, baseline: Column, predicted: Column
) -> DataFrame:
    return df.groupBy("yearid").agg(
        F.count("*").alias("cases"),
        F.sqrt(F.avg((predicted - actual) ** 2)).alias("model_error"),
        F.sqrt(F.avg((baseline - actual) ** 2)).alias("repeat_error"),
    )
