"""Graph connectivity via iterative joins, checkpointed each pass to limit recomputation on failure.

A membership table has one row per `member` and `group`. Members of the same group are connected,
but member pairs are never materialized: values propagate from member to group to member.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import (
    SkewAwareJoiner,
    IterativeJoin,
    lookup_join,
    with_group_aggregates,
)
from scorebook.workspace import IterationCheckpoint, StoredTable, store

logger = logging.getLogger(__name__)

# Reusing a random ordering lets a leader keep its priority over its new neighbours and absorb them
# too. On roster data, this halves the number of passes.
PASSES_PER_ORDER = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with a representative node, `component`.

    Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node into
    its leader: the first of itself and its neighbours in a pseudo-random order. Each new ordering
    removes a constant fraction of the nodes, so even a long chain takes only O(log n) passes.
    """
    contractions: list[StoredTable] = []
    checkpoint = IterationCheckpoint(edges.sparkSession)
    remaining = checkpoint.replace(_canonicalize_edges(edges))
    while remaining.row_count > 0:
        logger.info(
            "Contraction %d starts with %d edges",
            len(contractions),
            remaining.row_count,
        )
        leaders = store(
            _choose_leaders(remaining.rows, seed=len(contractions) // PASSES_PER_ORDER)
        )
        contractions.append(leaders)
        contracted = _replace_nodes(
            remaining.rows, ["a", "b"], leaders.rows, leaders.fits_broadcast
        )
        remaining = checkpoint.replace(_canonicalize_edges(contracted))

    # Unwind the contractions in reverse so each table joins only to the smaller one after it. The
    # join preserves the table's row count, so its measured size also applies to the result.
    labels = remaining.rows.toDF("node", "leader")
    fits_broadcast = True
    for leaders in reversed(contractions):
        labels = _replace_nodes(leaders.rows, ["leader"], labels, fits_broadcast)
        fits_broadcast = leaders.fits_broadcast
    return labels.withColumnRenamed("leader", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("priority"),
            F.col(column).alias("node"),
        )
        for column in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["node"].alias("leader"))
    )


def _replace_nodes(
    rows: DataFrame, columns: list[str], leaders: DataFrame, fits_broadcast: bool
) -> DataFrame:
    """Replace each node in `columns` with its leader, if it has one."""
    result = rows
    for column in columns:
        lookup = leaders.select(
            F.col("node").alias(column), F.col("leader").alias("_leader")
        )
        # Detect skew on `rows`, since using `result` would recompute the previous join.
        joined = SkewAwareJoiner(rows, [column]).join(
            result, lookup, "left", fits_broadcast=fits_broadcast
        )
        result = joined.withColumn(column, F.coalesce("_leader", column)).select(
            *rows.columns
        )
    return result


def find_member_components(memberships: DataFrame) -> DataFrame:
    """Return each `member` with its component's minimum ID (`least_member`) and size (`members`).

    Components are computed over groups, which are far fewer than members. Each member contributes
    edges from all of its groups to one anchor group.
    """
    anchors = store(memberships.groupBy("member").agg(F.min("group").alias("node")))
    edges = (
        lookup_join(memberships, anchors, ["member"])
        .select("group", "node")
        .toDF("a", "b")
    )
    labelled = lookup_join(
        anchors.rows, store(connected_components(edges)), ["node"], "left"
    )
    return with_group_aggregates(
        labelled.select("member", F.coalesce("component", "node").alias("component")),
        ["component"],
        F.min("member").alias("least_member"),
        F.count("*").alias("members"),
    ).drop("component")


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `member` with its `nearest` member of `origins` and the `distance` in hops.

    Ties go to the smallest origin, and both columns are null if no origin is reachable. This is a
    multi-source breadth-first search. Memberships are not reshuffled between iterations, and each
    iteration materializes only what it reaches.
    """
    members = store(memberships.select("member").distinct())
    sources = lookup_join(
        origins.select("member").distinct(), members, ["member"], "left_semi"
    )
    frontier = store(sources.withColumn("nearest", F.col("member")))
    min_origin = F.min("nearest").alias("nearest")
    levels: list[DataFrame] = []
    unvisited_count = members.row_count
    with (
        IterativeJoin(memberships, ["member"]) as by_member,
        IterativeJoin(memberships, ["group"]) as by_group,
    ):
        checkpoint = IterationCheckpoint(memberships.sparkSession)
        while True:
            logger.info("%d members at distance %d", frontier.row_count, len(levels))
            levels.append(frontier.rows.withColumn("distance", F.lit(len(levels))))
            unvisited_count -= frontier.row_count
            if 0 in (frontier.row_count, unvisited_count):
                break
            frontier_edges = by_member.join(
                frontier.rows, fits_broadcast=frontier.fits_broadcast
            )
            groups = checkpoint.replace(frontier_edges.groupBy("group").agg(min_origin))
            neighbours = by_group.join(
                groups.rows, fits_broadcast=groups.fits_broadcast
            )
            # A neighbour of the frontier is either unvisited or in one of the last two levels.
            candidates = _min_per_member(neighbours.drop("group"), *levels[-2:])
            frontier = store(candidates.filter(F.isnull("distance")).drop("distance"))
    return _min_per_member(members.rows, *levels)


def _min_per_member(*tables: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("distance", "nearest"))
    return union_by_name(*tables).groupBy("member").agg(*min_exprs)
