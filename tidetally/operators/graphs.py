"""Iterative graph algorithms on DataFrames.

Each pass is materialized to shared storage, which truncates lineage and limits recomputation after
executor loss to one pass. Joins on a node are salted to avoid skew from hubs and giant components.
Traversals run to completion, with no depth limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tidetally.functions.clock import ceil_div
from tidetally.operators.salting import (
    SALT,
    explode_salts,
    join_endpoints,
    join_salted,
    add_salt,
    collect_salts,
)
from tidetally.session import get_shuffle_partitions
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.workspace import materialize, new_scratch_path

_TRAVERSAL_COLUMNS = ("node", "root", "depth", "climbs")
_EDGE_COLUMNS = ("low", "high")
_ITERATIONS_PER_PASS = 5
_MIN_SHARD_EDGES = 50_000


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` with a `parent`. The input must be acyclic.

    Uses pointer jumping, so the number of passes is logarithmic in the depth. Nodes whose root is
    resolved are not written again. `parents` must be materialized.
    """
    initial_depth = lit(1).cast("bigint")
    pending = parents.select("node", "parent", initial_depth, lit(True)).toDF(
        *_TRAVERSAL_COLUMNS
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = _union([pending, *resolved]).select(
            "node", struct(*_TRAVERSAL_COLUMNS[1:])
        )
        updated = materialize(
            join_salted(
                pending, ancestors.toDF("root", "ahead"), "root", "node", "left"
            ).select(
                "node",
                coalesce("ahead.root", "root").alias("root"),
                (col("depth") + zeroifnull("ahead.depth")).alias("depth"),
                col("ahead.climbs").eqNullSafe(True).alias("climbs"),
            )
        )
        resolved.append(updated.filter(~col("climbs")))
        pending = updated.filter("climbs")
        if pending.isEmpty():
            return _union(resolved).drop("climbs")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges connect `low` to `high`. Each pass links every node to its smallest neighbour and
    contracts the resulting trees to their roots. This at least halves the graph every two passes,
    regardless of its diameter. Duplicate edges and self-loops are ignored.
    """
    contractions = []
    while not (edges := _materialize_edges(edges)).isEmpty():
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_forest_roots(materialize(parents)).drop("depth")
        contractions.append(roots)
        root_lookups = {end: roots.toDF(end, f"{end}_root") for end in _EDGE_COLUMNS}
        endpoints = [coalesce(f"{end}_root", end).alias(end) for end in _EDGE_COLUMNS]
        edges = join_endpoints(edges, root_lookups, "left").select(*endpoints)

    # Unwind the contractions in reverse, so each node is joined once regardless of the pass count.
    result = contractions.pop() if contractions else edges.toDF("node", "root")
    for roots in reversed(contractions):
        remapped = join_salted(
            roots, result.toDF("root", "final"), "root", "node", "left"
        )
        result = materialize(
            result.union(remapped.select("node", coalesce("final", "root")))
        )
    return result


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with the smallest node in its `component`."""
    labelled = nodes.join(find_component_roots(edges), "node", "left")
    return labelled.select(*nodes.columns, coalesce("root", "node").alias("component"))


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from any source to each reachable `node`.

    Nodes are one hop apart if they share a `group`. The breadth-first search traverses groups
    without enumerating their node pairs, and prunes visited groups after each hop. `memberships`
    must be materialized.
    """
    spark = memberships.sparkSession
    node_type = dict(memberships.dtypes)["node"]
    levels = BatchLog(spark, new_scratch_path(spark, "levels"), f"node {node_type}")
    frontier = levels.write(sources.select("node").distinct(), 0)
    hops = 0
    memberships = add_salt(memberships, "group")
    salts = materialize(memberships.groupBy("node").agg(collect_salts()))
    while not frontier.isEmpty():
        salted_frontier = explode_salts(frontier.join(salts, "node"))
        visited_groups = (
            memberships.join(salted_frontier, ["node", SALT], "left_semi")
            .select("group")
            .distinct()
        )
        flagged = materialize(
            memberships.join(
                visited_groups.withColumn("visited", lit(True)), "group", "left"
            )
        )
        memberships = flagged.filter(col("visited").isNull()).drop("visited")
        # Groups from earlier levels are already pruned, so only frontier nodes can be revisited.
        new_nodes = (
            flagged.filter("visited")
            .select("node")
            .distinct()
            .join(frontier, "node", "left_anti")
        )
        hops += 1
        frontier = levels.write(new_nodes, hops)
    return levels.read().withColumnRenamed("batch_id", "hops")


def weighted_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    min_shard_edges: int = _MIN_SHARD_EDGES,
) -> DataFrame:
    """Compute each `node`'s weighted degree (`strength`) and PageRank `score`.

    Edges are undirected, with columns `low`, `high` and `weight`. Scores start at 1. To avoid skew,
    a hub's edges are split across shards and its score is replicated to each, so no single task
    propagates it to all of the hub's neighbours.
    """
    both_directions = array(
        struct(col("low").alias("node"), col("high").alias("neighbour")),
        struct(col("high").alias("node"), col("low").alias("neighbour")),
    )
    arcs = materialize(edges.select(inline(both_directions), "weight"))
    edges_per_shard = max(
        min_shard_edges, arcs.count() // get_shuffle_partitions(edges.sparkSession)
    )
    # Arcs are symmetric, so these totals can be aggregated by either endpoint.
    node_totals = [
        F.sum("weight").alias("strength"),
        ceil_div(count("*"), edges_per_shard).alias("shards"),
    ]
    scores = materialize(
        arcs.groupBy("node").agg(*node_totals, lit(1.0).alias("score"))
    )
    hubs = scores.filter(col("shards") > 1).select("node", "shards")
    has_hubs = not hubs.isEmpty()
    if has_hubs:
        arcs = _shard_hubs(arcs, hubs)

    contribution = (col("score") / col("strength")).alias("offer")
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    next_score = 1 - damping + damping * F.sum(col("offer") * col("weight"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PASS == 0:
            scores = materialize(scores)
        # Without hubs the scores are already partitioned for the join, which saves a shuffle.
        if has_hubs:
            contributions = arcs.join(
                scores.select("node", contribution, shard), ["node", "shard"]
            )
        else:
            contributions = arcs.join(scores.select("node", contribution), "node")
        by_destination = contributions.groupBy(col("neighbour").alias("node"))
        scores = by_destination.agg(*node_totals, next_score.alias("score"))
    return scores.drop("shards")


def _shard_hubs(arcs: DataFrame, hubs: DataFrame) -> DataFrame:
    # Hubs are few enough to broadcast: each has more than a shuffle partition's share of the arcs.
    shard = pmod(xxhash64("neighbour"), coalesce("shards", lit(1)))
    sharded = arcs.join(broadcast(hubs), "node", "left").withColumn("shard", shard)
    return materialize(sharded.drop("shards"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges with sorted endpoints, dropping duplicates and self-loops."""
    ordered = edges.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS)).toDF(
        *_EDGE_COLUMNS
    )
    return materialize(ordered.filter(col("low") != col("high")).distinct())


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
