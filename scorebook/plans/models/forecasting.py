"""Time-based train/holdout split, fitting and scoring shared by the next-season forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.plans.models.linear import fit_ridge_regression
from scorebook.workspace import materialize

HOLDOUT_SEASONS = 3


def forecast_change(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit `change` on earlier seasons and return the latest three with a `predicted_change`.

    If there are no earlier seasons to train on, the predicted change is zero.
    """
    samples = materialize(samples)
    seasons_desc = samples.select("yearid").distinct().orderBy(F.desc("yearid"))
    latest_seasons = [season for (season,) in seasons_desc.take(HOLDOUT_SEASONS + 1)]
    if len(latest_seasons) <= HOLDOUT_SEASONS:
        return samples.withColumn("predicted_change", F.lit(0.0))
    is_train = F.col("yearid") <= latest_seasons[-1]
    predicted_change = fit_ridge_regression(
        samples.filter(is_train), "change", features
    )
    return samples.filter(~is_train).withColumn("predicted_change", predicted_change)
