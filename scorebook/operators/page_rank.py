"""Weighted PageRank with a compact representation for dense subgraphs.

Node IDs are strings. `edges` has `source`, `target` and `weight` columns. A junction is a directed
hyperedge: it represents an edge of weight 1 from each of its sources to each of its targets,
excluding self-loops. `junctions` has one row per `junction` and `node`, flagged `is_source`,
`is_target` or both, so it needs n rows rather than n squared.
"""

import uuid
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import IterativeJoin, skew_aware_join, lookup_join
from scorebook.workspace import IterationCheckpoint, StoredTable, materialize, store

# Checkpoint the scores periodically to bound the plan size and recomputation after executor loss.
ITERATIONS_PER_CHECKPOINT = 5

# ID of the synthetic pool node, also used to prefix junction IDs. Never collides with a real node.
_DANGLING_POOL_NODE = f"pool-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Graph:
    """A graph prepared for PageRank.

    `nodes` has `in_weight` and `out_weight` columns. `edges` run from a node or junction to a node,
    and `entries` run from a `source` node into a `junction`. `is_small` means that a table with one
    row per node and junction is known to be small enough to broadcast.
    """

    nodes: StoredTable
    edges: DataFrame
    entries: DataFrame | None
    is_small: bool


def build_graph(
    nodes: DataFrame, edges: DataFrame, junctions: DataFrame | None = None
) -> Graph:
    """Materialize the edges and junctions, and sum the edge weights for each distinct `node`."""
    if junctions is None:
        edges = store(edges).rows
        node_weights = _compute_node_weights(nodes, edges)
        return Graph(node_weights, edges, None, node_weights.fits_broadcast)

    endpoints = materialize(
        junctions.withColumn(
            "junction", F.concat(F.lit(f"{_DANGLING_POOL_NODE}:"), "junction")
        )
    )
    junction_sizes = store(
        endpoints.groupBy("junction").agg(
            F.count_if("is_source").alias("sources"),
            F.count_if("is_target").alias("targets"),
        )
    )
    junction_weights = lookup_join(endpoints, junction_sizes, ["junction"]).select(
        "node",
        F.when(F.col("is_source"), F.col("targets")).alias("out_weight"),
        F.when(F.col("is_target"), F.col("sources")).alias("in_weight"),
    )
    # Cancel the self-loops implied by a junction with explicit self-loops of weight -1.
    self_loops = endpoints.filter("is_source AND is_target").select(
        _edge_columns("node", "node", -1)
    )
    edges = store(edges.unionByName(self_loops)).rows
    node_weights = _compute_node_weights(union_by_name(nodes, junction_weights), edges)
    return Graph(
        node_weights,
        edges.unionByName(
            endpoints.filter("is_target").select(_edge_columns("junction", "node", 1))
        ),
        endpoints.filter("is_source").select(F.col("node").alias("source"), "junction"),
        node_weights.fits_broadcast and junction_sizes.fits_broadcast,
    )


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank `score`. Scores are initialized uniformly and sum to 1.

    A dangling node (one with no outgoing weight) distributes its score evenly across all nodes.
    Dangling nodes are lumped into one synthetic pool node, with their count in `stands_for` (Ipsen
    and Selee, 2007). Each iteration is then just a join and a sum, with no global total to collect.
    """
    node_count = max(graph.nodes.row_count, 1)
    pool = graph.nodes.rows.agg(
        F.lit(_DANGLING_POOL_NODE).alias("node"),
        F.lit(node_count).alias("out_weight"),
        F.count_if(F.col("out_weight") == 0).alias("stands_for"),
    )
    nodes = union_by_name(graph.nodes.rows.withColumn("stands_for", F.lit(1)), pool)
    uniform_score = F.col("stands_for") / node_count
    incoming_score = F.zeroifnull(F.sum(F.col("share") * F.col("weight")))
    next_score = (
        (1 - damping) * F.sum(uniform_score) + damping * incoming_score
    ).alias("score")
    share = F.try_divide("score", "out_weight").alias("share")

    with ExitStack() as stack:
        edge_join = stack.enter_context(
            IterativeJoin(_with_dangling_pool_edges(graph, nodes), ["source"])
        )
        junction_join = None
        if graph.entries is not None:
            junction_join = stack.enter_context(
                IterativeJoin(graph.entries, ["source"])
            )

        checkpoint = IterationCheckpoint(nodes.sparkSession)
        scores = nodes.withColumn("score", uniform_score).drop("stands_for")
        for iteration in range(1, iterations + 1):
            shares = scores.select(F.col("node").alias("source"), share)
            if junction_join is not None:
                # `shares` is used twice, so without a checkpoint the plan doubles every iteration.
                shares = checkpoint.replace(shares).rows
                junction_shares = junction_join.join(
                    shares, fits_broadcast=graph.is_small
                )
                shares = shares.union(
                    junction_shares.groupBy("junction").agg(F.sum("share"))
                )
            contribs = edge_join.join(shares, fits_broadcast=graph.is_small)
            scores = contribs.groupBy(F.col("target").alias("node")).agg(
                *_weight_totals(), next_score
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint.replace(scores).rows
    return scores.filter(F.col("node") != _DANGLING_POOL_NODE)


def _with_dangling_pool_edges(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Add an edge from the pool to every node, and copy dangling nodes' in-edges to the pool.

    The pool's out-edges carry their target's attributes, making them available in every iteration.
    """
    is_real_node = F.col("target") != _DANGLING_POOL_NODE
    pool_out_edges = nodes.withColumnRenamed("node", "target").withColumns(
        {"source": F.lit(_DANGLING_POOL_NODE), "weight": is_real_node.cast("int")}
    )
    edges = union_by_name(graph.edges, pool_out_edges)
    dangling_nodes = (
        graph.nodes.rows.filter(F.col("out_weight") == 0).select("node").toDF("target")
    )
    dangling_in_edges = skew_aware_join(
        edges, dangling_nodes, ["target"], "left_semi", graph.is_small
    )
    pool_in_edges = dangling_in_edges.select(
        "source", F.lit(_DANGLING_POOL_NODE).alias("target"), "weight"
    )
    return store(union_by_name(edges, pool_in_edges)).rows


def _edge_columns(source: str, target: str, weight: int) -> list[Column]:
    endpoints = F.col(source).alias("source"), F.col(target).alias("target")
    return [*endpoints, F.lit(weight).alias("weight")]


def _compute_node_weights(nodes: DataFrame, edges: DataFrame) -> StoredTable:
    weights = union_by_name(
        nodes,
        edges.select("source", "weight").toDF("node", "out_weight"),
        edges.select("target", "weight").toDF("node", "in_weight"),
    )
    return store(weights.groupBy("node").agg(*_weight_totals()))


def _weight_totals() -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("in_weight", "out_weight")
    ]
