"""Pitching report: each season's top ten pitchers who reached the post-season, and their averages.

Regular-season stints are included only if the player also pitched for that team in the post-season.
Each output row holds the averages across that season's selected pitchers. For individual metrics,
see `postseason_pitcher_ranking`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.baseball import win_loss_fraction
from scorebook.functions.expressions import all_not_null, sum_if
from scorebook.operators.ranking import top_per_group
from scorebook.plans.reports.report import Report
from scorebook.sources.extracts import POSTSEASON_RECORDS, REGULAR_RECORDS
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source

PITCHERS_PER_SEASON = 10

# Round ERAs to this many decimals before ranking, so that Spark's nondeterministic floating-point
# summation order can't affect ties.
ERA_DECIMALS = 9


def compute_team_totals(regular: DataFrame, post: DataFrame) -> DataFrame:
    """Aggregate each phase's row count, ERA sum, wins and losses by player, season and team.

    Post-season rows with a null team are kept. Regular-season rows with a null team are dropped,
    since they cannot match a post-season row.
    """
    is_post = F.col("is_post")
    return (
        regular.filter(all_not_null("teamid"))
        .withColumn("is_post", F.lit(False))
        .unionByName(post.withColumn("is_post", F.lit(True)))
        .filter(all_not_null(*PLAYER_SEASON_KEY))
        .withColumn("era", F.col("era").cast("double"))
        .groupBy(*PLAYER_SEASON_KEY, "teamid")
        .agg(
            *_phase_total_exprs("regular", ~is_post),
            *_phase_total_exprs("post", is_post),
        )
    )


def _phase_total_exprs(phase: str, in_phase: Column) -> list[Column]:
    return [
        F.count_if(in_phase).alias(f"{phase}_rows"),
        sum_if(in_phase, "era").alias(f"{phase}_era_total"),
        sum_if(in_phase, "w").alias(f"{phase}_wins"),
        sum_if(in_phase, "l").alias(f"{phase}_losses"),
    ]


def compute_pitcher_metrics(totals_df: DataFrame) -> DataFrame:
    """Compute each phase's mean ERA and win/loss fraction per season and eligible pitcher."""
    return (
        totals_df.filter(F.col("post_rows") > 0)
        .groupBy("yearid", "playerid")
        .agg(*_phase_metric_exprs("regular"), *_phase_metric_exprs("post"))
        .filter(all_not_null("regular_era"))
    )


def _phase_metric_exprs(phase: str) -> list[Column]:
    return [
        F.try_divide(F.sum(f"{phase}_era_total"), F.sum(f"{phase}_rows")).alias(
            f"{phase}_era"
        ),
        win_loss_fraction(F.sum(f"{phase}_wins"), F.sum(f"{phase}_losses")).alias(
            f"{phase}_win_loss"
        ),
    ]


def ranking_order() -> list[Column]:
    """Return the sort keys for `compute_pitcher_metrics`, best first (ascending, nulls first)."""
    return [
        F.round("regular_era", ERA_DECIMALS),
        F.col("regular_win_loss"),
        F.col("playerid"),
    ]


def select_top_pitchers(metrics_df: DataFrame) -> DataFrame:
    """Return up to ten top rows of `compute_pitcher_metrics` per season, with their `place`."""
    return top_per_group(metrics_df, ["yearid"], ranking_order(), PITCHERS_PER_SEASON)


def top_ten_pitchers(regular: DataFrame, post: DataFrame) -> DataFrame:
    """Build the report from regular and post-season rows with non-null ERA, wins and losses."""
    season_window = Window.partitionBy("yearid")
    return select_top_pitchers(
        compute_pitcher_metrics(compute_team_totals(regular, post))
    ).select(
        F.col("yearid").cast("int").alias("Year"),
        F.col("playerid").cast("string").alias("Player"),
        F.avg("regular_era").over(season_window).alias("Regular_Season_ERA"),
        F.avg("regular_win_loss").over(season_window).alias("Regular_Season_Win_Loss"),
        F.avg("post_era").over(season_window).alias("Post_Season_ERA"),
        F.avg("post_win_loss").over(season_window).alias("Post_Season_Win_Loss"),
    )


TOP_TEN_PITCHERS = Report(
    "Pitching",
    (REGULAR_RECORDS, POSTSEASON_RECORDS),
    top_ten_pitchers,
    headings={
        "Regular_Season_ERA": "Regular Season ERA",
        "Regular_Season_Win_Loss": "Regular Season Win/Loss",
        "Post_Season_ERA": "Post-season ERA",
        "Post_Season_Win_Loss": "Post-season Win/Loss",
    },
    order=("Year", "Player"),
)


def top_ten_pitchers_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each season's top ten pitchers. Return the rows even if validation fails."""
    return TOP_TEN_PITCHERS.run(spark, source, output_dir).rows
