"""Predict Hall of Fame induction from candidates' career statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import prefilter_by_lookup
from scorebook.plans.models.linear import fit_logistic_regression
from scorebook.sources.extracts import INDUCTIONS
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_tables
from scorebook.workspace import store

# Hold out and score the first-time candidates of every fourth year; train on all others.
HOLDOUT_INTERVAL = 4

CANDIDATE_COLUMNS = ("playerid", "first_ballot", "inducted")


def build_career_features() -> dict[str, Column]:
    """Build aggregates over a candidate's seasons before their first ballot. Votes are not used."""
    seasons = F.count("yearid")
    allstar_seasons = F.count("is_allstar")
    # Square roots dampen outliers caused by a single ID being shared by many players.
    totals = {
        name: F.sqrt(F.greatest(F.sum(name), F.lit(0)))
        for name in ("games", "wins", "strikeouts")
    }
    return {
        "seasons": seasons,
        "allstar_seasons": allstar_seasons,
        "allstar_share": F.zeroifnull(F.try_divide(allstar_seasons, seasons)),
        **totals,
    }


def build_candidate_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Return `first_ballot`, the `inducted` label and features for each player on a ballot."""
    tables = read_tables(
        spark, source, ["hall_of_fame", "appearances", "allstar_full", "pitching"]
    )
    candidates = store(
        tables["hall_of_fame"]
        .filter(all_not_null(*PLAYER_SEASON_KEY) & (F.col("category") == "Player"))
        .groupBy("playerid")
        .agg(
            F.min("yearid").alias("first_ballot"),
            (F.count_if(INDUCTIONS.matches()) > 0).alias("inducted"),
        )
    )
    stats = union_by_name(
        tables["appearances"].select(*PLAYER_SEASON_KEY, "g_all"),
        tables["allstar_full"].select(
            *PLAYER_SEASON_KEY, F.lit(True).alias("is_allstar")
        ),
        tables["pitching"].select(*PLAYER_SEASON_KEY, "w", "so"),
    )
    seasons = (
        prefilter_by_lookup(
            stats.filter(all_not_null(*PLAYER_SEASON_KEY)), candidates, ["playerid"]
        )
        .groupBy(F.col("playerid").alias("played_by"), "yearid")
        .agg(
            F.sum("g_all").alias("games"),
            F.bool_or("is_allstar").alias("is_allstar"),
            F.sum("w").alias("wins"),
            F.sum("so").alias("strikeouts"),
        )
    )
    before_first_ballot = F.expr("played_by = playerid AND yearid < first_ballot")
    return (
        candidates.rows.join(seasons, before_first_ballot, "left")
        .groupBy(*CANDIDATE_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in build_career_features().items()))
    )


def induction_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each holdout candidate's induction probability (`chance`) with logistic regression.

    Features use only seasons before the first ballot, so the model can score first-time candidates.
    """
    is_train = F.col("first_ballot") % HOLDOUT_INTERVAL != 0
    careers = store(
        build_candidate_careers(spark, source),
        known=F.count_if(is_train),
        known_inducted=F.count_if(is_train & F.col("inducted")),
    )
    train_count = careers.measured["known"]
    positive_count = careers.measured["known_inducted"]
    if 0 < positive_count < train_count:
        features = [
            name for name in careers.rows.columns if name not in CANDIDATE_COLUMNS
        ]
        probability = fit_logistic_regression(
            careers.rows.filter(is_train), "inducted", features
        )
    else:
        # The training set has at most one class, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((positive_count + 1) / (train_count + 2))
    return careers.rows.filter(~is_train).select(
        *CANDIDATE_COLUMNS, probability.alias("chance")
    )
