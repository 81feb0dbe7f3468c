"""Pitchers' rankings, careers and earned run averages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    FULL_SEASON_OUTS,
    career_window,
    has_era_inputs,
    has_valid_player_id,
    per_nine_innings,
    weighted_era,
    win_loss_fraction,
)
from scorebook.functions.expressions import all_not_null, sum_if
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import IterativeJoin
from scorebook.operators.ranking import top_per_group, with_row_number
from scorebook.plans.analytics.seasons import read_pitching_workload
from scorebook.plans.reports.top_ten_pitchers import (
    compute_pitcher_metrics,
    ranking_order,
    compute_team_totals,
)
from scorebook.sources.extracts import POSTSEASON_RECORDS, REGULAR_RECORDS
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source, read_table
from scorebook.workspace import IterationCheckpoint, materialize

LEAGUE_SEASON = ("yearid", "lgid")
LEAGUE_LEADERS = 10
ROLLING_WINDOW_YEARS = 3
ADJUSTMENT_ITERATIONS = 10


def postseason_pitcher_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full yearly ranking behind the top-ten report, with per-pitcher metrics.

    `place` has no gaps, and ranks 1 to 10 are the players in the report.
    """
    regular = REGULAR_RECORDS.read(spark, source)
    postseason = POSTSEASON_RECORDS.read(spark, source)
    ranked = with_row_number(
        compute_pitcher_metrics(compute_team_totals(regular, postseason)),
        ["yearid"],
        ranking_order(),
    )
    metric_cols = ("regular_era", "regular_win_loss", "post_era", "post_win_loss")
    return ranked.select("yearid", "playerid", "place", *metric_cols)


def league_era_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten lowest full-season ERAs per league and season, with the league-wide ERA.

    Equal ERAs share a rank, so ties may produce more than ten rows.
    """
    stints = read_pitching_workload(spark, source, "lgid").filter(all_not_null("lgid"))
    league_eras = stints.groupBy(*LEAGUE_SEASON).agg(weighted_era().alias("league_era"))
    qualified_seasons = (
        stints.groupBy(*LEAGUE_SEASON, "playerid")
        .agg(F.sum("ipouts").alias("outs"), weighted_era().alias("era"))
        .filter(F.col("outs") >= FULL_SEASON_OUTS)
    )
    return (
        top_per_group(
            qualified_seasons, LEAGUE_SEASON, ["era"], LEAGUE_LEADERS, ties=True
        )
        .join(league_eras, list(LEAGUE_SEASON))
        .select(*LEAGUE_SEASON, "playerid", "place", "outs", "era", "league_era")
    )


def pitcher_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pitcher's career span, teams, record, and regular-season and postseason ERA.

    `team_path` lists distinct teams ordered by first season and then by id, joined by '>'. Both
    ERAs are weighted by outs. Pitchers without a regular-season row are excluded.
    """
    team_debuts = F.collect_list(
        F.when(all_not_null("teamid"), F.struct(F.array_min("years"), "teamid"))
    )
    team_path = F.when(
        F.count("teamid") > 0, F.array_join(F.sort_array(team_debuts)["teamid"], ">")
    )
    years = F.array_distinct(F.flatten(F.collect_list("years")))
    wins = F.zeroifnull(F.sum("w"))
    losses = F.zeroifnull(F.sum("l"))
    return (
        _totals_per_team(spark, source)
        .groupBy("playerid")
        .agg(
            F.array_min(years).alias("first_year"),
            F.array_max(years).alias("last_year"),
            F.size(years).cast("bigint").alias("seasons"),
            team_path.alias("team_path"),
            wins.alias("wins"),
            losses.alias("losses"),
            win_loss_fraction(wins, losses).alias("win_loss"),
            weighted_era().alias("era"),
            per_nine_innings(F.sum("post_er"), F.sum("post_outs")).alias("post_era"),
        )
        .filter(F.col("seasons") > 0)
    )


def _totals_per_team(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate `years` and totals per pitcher and team. Postseason totals have a null `teamid`."""
    regular = read_table(spark, source, "pitching").filter(
        all_not_null(*PLAYER_SEASON_KEY)
    )
    postseason = (
        read_table(spark, source, "pitching_post")
        .filter(all_not_null(*PLAYER_SEASON_KEY) & has_era_inputs())
        .select(
            "playerid", F.col("er").alias("post_er"), F.col("ipouts").alias("post_outs")
        )
    )
    return (
        union_by_name(regular, postseason)
        .groupBy("playerid", "teamid")
        .agg(
            F.collect_set("yearid").alias("years"),
            *(sum_if(has_era_inputs(), name).alias(name) for name in ("er", "ipouts")),
            *(F.sum(name).alias(name) for name in ("w", "l", "post_er", "post_outs")),
        )
    )


def rolling_three_season_era(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each pitcher's rolling three-year ERA and flag the best complete window as `peak`.

    Windows span calendar years, so a missed year is not replaced by an earlier one. Ties for `peak`
    go to the earliest window.
    """
    rolling_window = career_window().rangeBetween(
        1 - ROLLING_WINDOW_YEARS, Window.currentRow
    )
    outs = F.sum("ipouts").over(rolling_window)
    ranking_window = Window.partitionBy("playerid").orderBy(
        F.desc("seasons"), "rolling_era", "yearid"
    )
    is_peak = (F.col("seasons") == ROLLING_WINDOW_YEARS) & (
        F.row_number().over(ranking_window) == 1
    )
    return (
        read_pitching_workload(spark, source)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.sum("er").alias("er"), F.sum("ipouts").alias("ipouts"))
        .select(
            *PLAYER_SEASON_KEY,
            F.count("*").over(rolling_window).cast("int").alias("seasons"),
            outs.alias("outs"),
            per_nine_innings(F.sum("er").over(rolling_window), outs).alias(
                "rolling_era"
            ),
        )
        .withColumn("peak", is_peak)
    )


def league_adjusted_era(spark: SparkSession, source: Source) -> DataFrame:
    """Compute career ERAs adjusted for the run environment of each league and season.

    Runs are modelled as a pitcher's baseline ERA (`level`) times a league-season `factor`. The two
    are estimated alternately, starting from factors of 1. Rows stay partitioned by player
    throughout, so each iteration shuffles little more than the factors.
    """
    season_totals = materialize(
        read_pitching_workload(spark, source, "lgid")
        .filter(has_valid_player_id() & all_not_null("lgid") & (F.col("er") >= 0))
        .groupBy("playerid", *LEAGUE_SEASON)
        .agg(F.sum("er").alias("er"), F.sum("ipouts").alias("ipouts"))
    )
    level_expr = _estimate_given("factor")
    factor_expr = _estimate_given("level")
    checkpoint = IterationCheckpoint(spark)
    with (
        IterativeJoin(season_totals, ["playerid"]) as player_join,
        IterativeJoin(player_join.placed_rows, LEAGUE_SEASON) as season_join,
    ):
        with_factors = player_join.placed_rows.withColumn("factor", F.lit(1.0))
        for _ in range(ADJUSTMENT_ITERATIONS - 1):
            levels = with_factors.groupBy("playerid").agg(level_expr.alias("level"))
            with_levels = player_join.join(levels, fits_broadcast=False)
            factors = checkpoint.replace(
                with_levels.groupBy(*LEAGUE_SEASON).agg(factor_expr.alias("factor"))
            )
            with_factors = season_join.join(
                factors.rows, fits_broadcast=factors.fits_broadcast
            )
        careers = with_factors.groupBy("playerid").agg(
            F.sum("ipouts").alias("outs"),
            weighted_era().alias("raw_era"),
            level_expr.alias("adjusted_era"),
        )
        return materialize(careers)


def _estimate_given(fixed_col: str) -> Column:
    """Estimate a group's level or factor from its runs, holding `fixed_col` fixed; 1 if undefined."""
    return F.coalesce(
        per_nine_innings(F.sum("er"), F.sum(F.col("ipouts") * F.col(fixed_col))),
        F.lit(1.0),
    )
