"""Salary analytics: breakdowns by role, peer comparisons, trends and inequality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import (
    FIELDING,
    FULL_SEASON_OUTS,
    OTHER,
    PITCHING,
    career_window,
    weighted_era,
)
from scorebook.functions.expressions import all_not_null, sum_if
from scorebook.operators.grouping import balanced_aggregate, union_by_name
from scorebook.operators.joins import KeyStats, skew_aware_join, lookup_join
from scorebook.operators.ranking import (
    lower_middle,
    top_per_group,
    upper_middle,
    value_distribution,
)
from scorebook.plans.analytics.seasons import (
    read_game_counts,
    read_valid_salaries,
    paid_seasons,
    season_salary_expr,
    season_role,
    read_pitching_workload,
)
from scorebook.sources.extracts import ALLSTAR_GAMES
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source
from scorebook.workspace import materialize, store

PEER_GROUP_KEYS = ("yearid", "season_role")
TOP_EARNERS = 10

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def average_salaries_per_player(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean infielder and pitcher salaries per season, counting each player exactly once.

    The published report weights a salary once per appearances row, so traded players and duplicate
    rows bias its means. This job avoids that bias.
    """
    fielding_pay = F.when(F.col("season_role") == FIELDING, F.col("pay"))
    pitching_pay = F.when(F.col("season_role") == PITCHING, F.col("pay"))
    return (
        paid_seasons(spark, source)
        .groupBy("yearid")
        .agg(
            F.count(fielding_pay).alias("fielders"),
            F.count(pitching_pay).alias("pitchers"),
            F.avg(fielding_pay).alias("fielding_pay"),
            F.avg(pitching_pay).alias("pitching_pay"),
        )
    )


def salary_rollup_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up payroll by role per team and season, with league, season and grand totals.

    `deals` counts contracts: one per player, team, league and season. `grain` is the row's
    aggregation level.
    """
    rollup_keys = ("yearid", "lgid", "teamid")
    salaries = read_valid_salaries(spark, source, "lgid", "teamid").filter(
        all_not_null(*rollup_keys)
    )
    games = read_game_counts(spark, source)
    # Share key statistics so that contracts and roles are co-partitioned for the join.
    key_stats = KeyStats(union_by_name(salaries, games), PLAYER_SEASON_KEY)
    max_salary = F.max("salary").alias("worth")
    contracts = balanced_aggregate(
        salaries, ("playerid", *rollup_keys), max_salary, sizes=key_stats
    )
    roles = balanced_aggregate(games, PLAYER_SEASON_KEY, season_role(), sizes=key_stats)
    payroll_by_role = [
        F.zeroifnull(sum_if(F.col("season_role") == role, "worth")).alias(role.lower())
        for role in (FIELDING, PITCHING, OTHER)
    ]
    team_payrolls = (
        skew_aware_join(contracts, roles, PLAYER_SEASON_KEY, "left", sizes=key_stats)
        .fillna({"season_role": OTHER})
        .groupBy(*rollup_keys)
        .agg(F.count("*").alias("deals"), *payroll_by_role)
    )
    metric_cols = ("deals", "fielding", "pitching", "other")
    grain = (
        F.when(all_not_null("teamid"), "team")
        .when(all_not_null("lgid"), "league")
        .when(all_not_null("yearid"), "year")
        .otherwise("all")
    )
    return (
        team_payrolls.rollup(*rollup_keys)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select(grain.alias("grain"), *rollup_keys, *metric_cols)
    )


def salary_against_role_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each player's salary with the mean and exact distribution for their season and role.

    The peer group includes the player. `share_at_or_below` is the fraction of peers paid the same
    or less, so equal salaries get equal values and the highest gets 1.
    """
    seasons = materialize(paid_seasons(spark, source))
    distribution = store(value_distribution(seasons, PEER_GROUP_KEYS, "pay"))
    peer_mean = F.col("group_total") / F.col("group_rows")
    return lookup_join(seasons, distribution, [*PEER_GROUP_KEYS, "pay"]).select(
        "playerid",
        *PEER_GROUP_KEYS,
        "pay",
        peer_mean.alias("peer_mean"),
        (F.col("pay") / peer_mean).alias("pay_ratio"),
        (F.col("at_or_below") / F.col("group_rows")).alias("share_at_or_below"),
    )


def top_earners_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's ten highest-paid pitchers and infielders, with an all-star flag.

    Ties are broken by player id. `allstar` marks those who played in an all-star game that season.
    """
    allstar_games = ALLSTAR_GAMES.read(spark, source).withColumn(
        "is_allstar_game", F.lit(True)
    )
    combined_df = union_by_name(
        read_valid_salaries(spark, source),
        read_game_counts(spark, source),
        allstar_games,
    )
    is_allstar = (F.count("is_allstar_game") > 0).alias("allstar")
    seasons = balanced_aggregate(
        combined_df, PLAYER_SEASON_KEY, season_role(), season_salary_expr(), is_allstar
    )
    candidates = seasons.filter(all_not_null("pay") & (F.col("season_role") != OTHER))
    top_earners = top_per_group(
        candidates, PEER_GROUP_KEYS, [F.desc("pay"), "playerid"], TOP_EARNERS
    )
    return top_earners.select(*PEER_GROUP_KEYS, "place", "playerid", "pay", "allstar")


def salary_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each player's salary with their previous paid season, across gaps and team changes.

    A season's `teamid` is the highest-paying team. Ties are broken by team id, with nulls last.
    """
    top_contract = F.min(F.struct(-F.col("salary"), F.isnull("teamid"), "teamid"))
    return (
        read_valid_salaries(spark, source, "teamid")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(top_contract["teamid"].alias("teamid"), season_salary_expr())
        .select(
            "*",
            F.lag("yearid").over(career_window()).alias("previous_year"),
            F.lag("pay").over(career_window()).alias("previous_pay"),
            (F.col("pay") / F.lag("pay").over(career_window())).alias("growth"),
            (F.col("teamid") != F.lag("teamid").over(career_window())).alias("moved"),
        )
    )


def salary_median_and_gini(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, top-decile share and Gini coefficient of each season's salaries.

    Salaries are long-tailed, so the mean says little about the typical player. The top decile is
    rounded up to whole players. All three metrics are derived from a frequency table, so only
    distinct salaries are sorted.
    """
    seasons = (
        read_valid_salaries(spark, source)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(season_salary_expr())
    )
    pay, frequency = F.col("pay"), F.col("copies")
    player_count = F.col("group_rows")
    cumulative_count = F.col("at_or_below")
    total_pay = F.sum(frequency * pay)

    remaining_decile_slots = F.ceil(player_count / 10) - (
        player_count - cumulative_count
    )
    top_decile_count = F.greatest(F.least(frequency, remaining_decile_slots), F.lit(0))
    # Gini weight: the sum of 2i - n - 1 over the ranks i of all rows with this salary.
    rank_weight = frequency.cast("double") * (
        2 * cumulative_count - frequency - player_count
    )
    return (
        value_distribution(seasons, ["yearid"], "pay")
        .groupBy("yearid")
        .agg(
            F.sum(frequency).alias("players"),
            ((lower_middle("pay") + upper_middle("pay")) / 2).alias("median_pay"),
            (F.sum(top_decile_count * pay) / total_pay).alias("top_tenth_share"),
            (F.sum(rank_weight * pay) / (F.sum(frequency) * total_pay)).alias("gini"),
        )
    )


def approx_salary_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate salary percentiles per season and role using mergeable sketches.

    Each percentile is an observed salary, and `players` is an exact count.
    """
    percentile_array = F.percentile_approx(
        "pay", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (
        percentile_array[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        paid_seasons(spark, source)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(F.count("*").alias("players"), *percentiles)
    )


def pay_against_era_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each season's least-squares regression and correlation of log salary on ERA.

    Only pitchers with a full season are included. A negative `slope` means that better pitchers are
    paid more. The coefficients are null if ERA is constant, and the correlation is null if either
    ERA or salary is constant.
    """
    qualified_seasons = (
        union_by_name(
            read_valid_salaries(spark, source), read_pitching_workload(spark, source)
        )
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            weighted_era().alias("era"),
            season_salary_expr(),
            F.sum("ipouts").alias("outs"),
        )
        .filter(all_not_null("pay") & (F.col("outs") >= FULL_SEASON_OUTS))
    )
    x, y = F.col("era"), F.ln("pay")
    # Detect constant values with min and max, since rounding error can leave the variance above 0.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return qualified_seasons.groupBy("yearid").agg(
        F.count("*").alias("pitchers"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
    )
