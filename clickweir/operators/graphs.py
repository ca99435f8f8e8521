"""Graph algorithms over edge tables with the columns `source` and `target`.

Each algorithm iterates joins and aggregations. Iterations are materialized to shared storage, which
truncates the lineage and limits recomputation after an executor loss to the current iteration.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import HotKeys, hot_keys, lookup_join, skew_join
from clickweir.runtime import (
    cached,
    run_in_parallel,
    create_literal_df,
    materialize,
    release_materialized,
    shuffle_width,
)
from clickweir.schemas import INT, TEXT, build_schema

_LEVELS_PER_TABLE = 10


@contextmanager
def _cached_adjacency(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly joining the edges to tables with at most one row per `source`.

    The edges are partitioned, sorted and cached once, so each iteration shuffles only its nodes. Edges from
    hubs (high-degree nodes) stay spread across all tasks instead, and the few hub rows are broadcast to them.
    """
    hubs = hot_keys(edges, ["source"])
    non_hub_edges = edges.filter(~hubs.match()).repartition(
        shuffle_width(edges.sparkSession), "source"
    )
    with cached(non_hub_edges.sortWithinPartitions("source")) as edges_by_source:

        def join_edges(nodes: DataFrame) -> DataFrame:
            non_hub_joined = edges_by_source.join(nodes, "source")
            if not hubs:
                return non_hub_joined
            hub_joined = edges.filter(hubs.match()).join(
                F.broadcast(nodes.filter(hubs.match())), "source"
            )
            return non_hub_joined.unionByName(hub_joined)

        yield join_edges


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s `rank` with a fixed number of PageRank iterations over distinct edges with a `weight`.

    In each iteration, rank that does not flow along edges is redistributed uniformly (teleportation). The update
    is linear, so Spark only propagates one unit of flow per node. The teleport shares are derived afterwards
    from the per-iteration totals, so no iteration has to wait for a global sum.
    """
    nodes, indexed_edges = _index_graph(materialize(edges, "edges"), damping)
    step_flows = [nodes.selectExpr("number AS source", "1D AS flow")]
    inflow = F.sum(F.col("flow") * F.col("share"))
    with _cached_adjacency(indexed_edges) as join_edges:
        for _ in range(iterations):
            step_flows.append(
                materialize(
                    join_edges(step_flows[-1])
                    .groupBy("target")
                    .agg(inflow)
                    .toDF("source", "flow"),
                    "flow",
                )
            )

    flows = reduce(
        DataFrame.union,
        (flow.selectExpr("*", f"{age} AS age") for age, flow in enumerate(step_flows)),
    )
    teleport_shares = _compute_teleport_shares(
        dict(flows.groupBy("age").sum("flow").collect()), iterations
    )
    rank = F.sum(F.col("flow") * F.get(F.lit(teleport_shares), "age"))
    ranks = flows.groupBy(F.col("source").alias("number")).agg(rank.alias("rank"))
    return nodes.join(ranks, "number").select("node", "rank")


def _index_graph(edges: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Assign each `node` an ID (`number`) for faster joins, and each edge its damped `share` of its source's flow."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(
        nodes.withColumn("number", F.monotonically_increasing_id()), "nodes"
    )
    indexed_edges = edges
    for endpoint in ("source", "target"):
        indexed_edges = lookup_join(
            indexed_edges,
            nodes.toDF(endpoint, f"{endpoint}_outflow", f"{endpoint}_number"),
            [endpoint],
            typical=edges,
        )
    indexed_edges = indexed_edges.select(
        "source_number",
        "target_number",
        damping * F.col("weight") / F.col("source_outflow"),
    )
    return nodes, materialize(indexed_edges.toDF("source", "target", "share"), "links")


def _compute_teleport_shares(
    flow_by_age: Mapping[int, float], iterations: int
) -> list[float]:
    """Return the per-node teleport share 0, 1, ... iterations before the end, given the total flow at each age."""
    shares: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            share * flow_by_age.get(age, 0) for age, share in enumerate(shares, start=1)
        )
        shares.insert(0, (1 - propagated_mass) / flow_by_age.get(0, 1))
    return shares


def breadth_first_search(edges: DataFrame, start_node: str) -> DataFrame:
    """Return each reachable `node` with its minimum `depth`, and its smallest parent in the previous level as `via`."""
    visited = frontier = create_literal_df(
        edges.sparkSession,
        [(start_node, 0, None)],
        build_schema(node=TEXT, depth=INT, via=TEXT),
    )
    checkpoints: list[DataFrame] = []
    with _cached_adjacency(
        materialize(edges.select("source", "target").distinct(), "edges")
    ) as join_edges:
        for depth in count(1):
            frontier = (
                join_edges(frontier.select(F.col("node").alias("source")))
                .groupBy(F.col("target").alias("node"))
                .agg(F.lit(depth).alias("depth"), F.min("source").alias("via"))
                .join(visited.select("node"), "node", "left_anti")
            )
            frontier = materialize(frontier, "level")
            if frontier.isEmpty():
                return visited
            if depth % _LEVELS_PER_TABLE == 0:
                visited = materialize(visited, "reached")
                release_materialized(*checkpoints)
                checkpoints = [visited]
            visited = visited.unionByName(frontier)
            checkpoints.append(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. The smallest node itself is omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond". A chain of length n converges in O(log n) steps, and the edge count never
    grows. New hubs form along the way, so hot keys are detected again in every iteration.
    """
    oriented = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    edges = materialize(oriented.filter("high <> low").distinct(), "edges")
    while True:
        checks = (
            partial(_is_star_forest, edges),
            *(partial(hot_keys, edges, [endpoint]) for endpoint in ("low", "high")),
        )
        converged, low_hubs, high_hubs = run_in_parallel(edges.sparkSession, *checks)
        if converged:
            return edges.toDF("node", "component")
        previous_edges, edges = edges, materialize(
            _small_star(_large_star(edges, low_hubs), high_hubs), "edges"
        )
        release_materialized(previous_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
        hubs,
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"], hot=hubs)
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )
