"""Cluster player seasons into roles by their share of games at each position."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import POSITIONS, has_valid_player_id
from scorebook.functions.expressions import sum_columns, all_not_null
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_table
from scorebook.workspace import materialize

# K-means has converged once no centroid moves further than this in an iteration.
CONVERGENCE_TOLERANCE = 0.01

Centroid = Sequence[float]


def build_position_profiles(appearances: DataFrame) -> DataFrame:
    """Compute the share of games at each position for player seasons with `position_games` > 0."""
    games = F.col("position_games")
    return (
        appearances.filter(has_valid_player_id() & all_not_null("yearid"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            *(
                F.sum(F.greatest(position, F.lit(0))).alias(position)
                for position in POSITIONS
            )
        )
        .withColumn("position_games", sum_columns(map(F.col, POSITIONS)))
        .filter(games > 0)
        .withColumns({position: F.col(position) / games for position in POSITIONS})
    )


def fit_centroids(profiles: DataFrame) -> list[Centroid]:
    """Run k-means, initialized with a one-hot centroid for each of the seven positions.

    Unlike MLlib's random initialization, this is deterministic and keeps cluster IDs interpretable:
    cluster i is seeded from `POSITIONS[i]`. Only the seven centroids are collected to the driver.
    Every iteration that moves a centroid lowers the within-cluster sum of squares, so the loop
    terminates.
    """
    centroids: list[Centroid] = [
        [float(axis == position) for axis in POSITIONS] for position in POSITIONS
    ]
    mean = F.array(*map(F.avg, POSITIONS))
    while True:
        assigned = profiles.withColumn("cluster_id", find_nearest_centroid(centroids))
        means = dict(assigned.groupBy("cluster_id").agg(mean).collect())
        previous, centroids = centroids, [
            means.get(index, old) for index, old in enumerate(centroids)
        ]
        if max(map(math.dist, previous, centroids)) <= CONVERGENCE_TOLERANCE:
            return centroids


def find_nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return an expression for the index of the centroid nearest to a profile."""
    shares = [F.col(position) for position in POSITIONS]

    def distance_score_expr(centroid: Centroid) -> Column:
        # Squared distance minus the profile's squared norm, which is the same for every centroid.
        squared_norm = sum(value**2 for value in centroid)
        return squared_norm - 2 * sum_columns(
            share * value for share, value in zip(shares, centroid)
        )

    candidates = (
        F.struct(
            distance_score_expr(centroid).alias("remoteness"),
            F.lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.least(*candidates)["index"]


def position_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster all player seasons by position, including catchers and outfielders.

    The reports' rule-based classification covers only pitchers and infielders and drops the rest.
    """
    profiles = materialize(
        build_position_profiles(read_table(spark, source, "appearances"))
    )
    cluster_id = find_nearest_centroid(fit_centroids(profiles))
    return profiles.select(
        *PLAYER_SEASON_KEY, "position_games", cluster_id.alias("cluster_id")
    )
