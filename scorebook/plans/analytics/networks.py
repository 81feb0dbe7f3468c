"""Graph analytics on teammate relationships and player moves between teams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.baseball import has_valid_player_id
from scorebook.functions.expressions import all_not_null
from scorebook.operators.graph import find_member_components, find_nearest_origins
from scorebook.operators.joins import lookup_join
from scorebook.operators.page_rank import build_graph, page_rank
from scorebook.sources.extracts import INDUCTIONS
from scorebook.sources.tables import TEAM_SEASON_KEY, Source, read_table
from scorebook.workspace import store

DRAW_ITERATIONS = 20
DAMPING = 0.85

# Moves are enumerated as explicit edges for players with up to this many rows. Longer careers use
# junction nodes, which count the same moves without generating every pair of teams.
MAX_LISTED_CAREER_ROWS = 64


def read_roster_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read appearances with a valid player id and a non-null team and season."""
    return (
        read_table(spark, source, "appearances")
        .filter(has_valid_player_id() & all_not_null(*TEAM_SEASON_KEY))
        .select("playerid", *TEAM_SEASON_KEY)
    )


def read_roster_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Read rosters as pairs of player (`member`) and team-season (`group`)."""
    roster_id = F.concat_ws(":", "yearid", "teamid")
    return (
        read_roster_rows(spark, source)
        .select("playerid", roster_id)
        .toDF("member", "group")
    )


def teammate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the teammate graph, labelled by their minimum player id.

    Leagues whose players share a component exchange players, so their statistics are comparable.
    """
    return find_member_components(
        read_roster_memberships(spark, source)
    ).withColumnsRenamed(
        {"member": "playerid", "least_member": "group_id", "members": "group_size"}
    )


def hall_of_fame_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Find each player's nearest inductee and shortest-path distance in the teammate graph.

    Inductees are at `distance` 0 from themselves. Ties for `nearest` are broken by the lowest id.
    Both columns are null if no inductee is reachable.
    """
    inductees = INDUCTIONS.read(spark, source).withColumnRenamed("playerid", "member")
    distances = find_nearest_origins(read_roster_memberships(spark, source), inductees)
    return distances.withColumnRenamed("member", "playerid")


def team_draw_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score teams with PageRank by how strongly they attract players from high-scoring teams.

    A move is an edge from each of a player's teams in one year to each different team in the next.
    A team's `score` is distributed equally over its outgoing moves, and all scores sum to 1.
    """
    rosters = read_roster_rows(spark, source)
    long_career_players = store(
        rosters.groupBy("playerid")
        .count()
        .filter(F.col("count") > MAX_LISTED_CAREER_ROWS)
    )
    short_careers, junctions = rosters, None
    if long_career_players.row_count > 0:
        short_careers = lookup_join(
            rosters, long_career_players, ["playerid"], "left_anti"
        )
        junctions = _build_offseason_junctions(
            lookup_join(rosters, long_career_players, ["playerid"], "left_semi")
        )
    teams = rosters.select(F.col("teamid").alias("node"))
    graph = build_graph(teams, _count_short_career_moves(short_careers), junctions)
    return page_rank(graph, DRAW_ITERATIONS, DAMPING).withColumnsRenamed(
        {"node": "teamid", "in_weight": "moves_in", "out_weight": "moves_out"}
    )


def _count_short_career_moves(rosters: DataFrame) -> DataFrame:
    """Count moves per source and target team. The input must contain only short careers."""

    def is_move_target(team_season: Column) -> Column:
        is_next_year = team_season["yearid"].cast("bigint") - 1 == F.col("yearid")
        return is_next_year & (team_season["teamid"] != F.col("source"))

    return (
        rosters.groupBy("playerid")
        .agg(F.collect_set(F.struct("teamid", "yearid")).alias("stays"))
        .select("stays", F.inline("stays").alias("source", "yearid"))
        .select(
            "source",
            F.explode(F.filter("stays", is_move_target)["teamid"]).alias("target"),
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def _build_offseason_junctions(rosters: DataFrame) -> DataFrame:
    """Build one junction node per player and offseason, linking the teams before to those after."""
    year = F.col("yearid").cast("bigint")
    is_before = F.col("is_before")
    junction_id = F.concat_ws(
        ":", F.when(is_before, year).otherwise(year - 1), "playerid"
    )
    return (
        rosters.withColumn("is_before", F.explode(F.lit([True, False])))
        .groupBy(junction_id.alias("junction"), F.col("teamid").alias("node"))
        .agg(
            F.bool_or(is_before).alias("is_source"),
            F.bool_or(~is_before).alias("is_target"),
        )
    )
