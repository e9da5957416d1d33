"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the edges with the current node values followed by an aggregation
by node, both partial before the shuffle, so a hub with a large share of the edges is
combined per task first. The edges are materialised once, hash-partitioned by source, and
every round's node values are checkpointed into the shared checkpoint folder, which cuts the
lineage (a lost executor recomputes one round, not the whole loop). Only one scalar per round
(changed nodes, dangling mass) comes back to the driver to decide when to stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def nodes_of(edges: DataFrame) -> DataFrame:
    """Distinct nodes appearing on either end of an edge."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _linked_to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of the node and its neighbours.

    ``larger_only`` relinks the neighbours above the node (the large-star step); otherwise
    ``pairs`` holds only neighbours below it, and the node itself is relinked too (small-star).
    """
    smallest = pairs.groupBy("src").agg(F.min("dst").alias("low")).select(
        F.col("src").alias("centre"), F.least("src", "low").alias("low"))
    linked = pairs.join(smallest, pairs["src"] == smallest["centre"])
    if larger_only:
        return linked.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    moved = linked.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    own = smallest.select(F.col("centre").alias("src"), F.col("low").alias("dst"))
    return moved.union(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id connected to the node.

    Direction is ignored and nodes with a null end are left out. Large-star and small-star
    steps alternate until no link changes, which takes few rounds even on long chains; every
    node then links straight to the smallest node of its component.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = nodes_of(edges)
    links = _checkpoint(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst").cast("long"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = _checkpoint(_linked_to_smallest(_linked_to_smallest(both, True), False))
    return nodes.join(links, nodes["node"] == links["src"], "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """(node, rank) for a weighted directed graph; ranks sum to 1.

    ``edges`` has (src, dst, weight). A node's out-weight is spread over its edges in
    proportion to weight; nodes without out-edges spread their rank over all nodes. Rounds go on
    until no rank changes by more than ``tol`` relative to its value; each round shrinks the
    change by ``damping`` at least, so this always comes.
    """
    spark = edges.sparkSession
    w = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = _checkpoint(
        w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).repartition("src")
    )
    nodes = _checkpoint(
        nodes_of(w).join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = _checkpoint(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    while True:
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c")
        )
        nxt = _checkpoint(
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left").select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                F.col("rank").alias("prev"),
            )
        )
        moved = nxt.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
        ranks = nxt.select("node", "has_out", "rank")
        if moved is not None and moved < tol:
            break
    return ranks.select("node", "rank")


#: Stored rounds of a search that are merged into one table once there are so many.
_ROUNDS_PER_TABLE = 16


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """(node, hops): least number of directed edges from ``source`` to each reachable node.

    Each round writes only the nodes it reaches first; the rounds' tables are merged now and then.
    """
    spark = edges.sparkSession
    adj = _checkpoint(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                      .distinct().repartition("src"))
    frontier = _checkpoint(spark.createDataFrame([(source, 0)], "node string, hops int"))
    visited = [frontier]
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        seen = reduce(DataFrame.unionByName, visited)
        reached = frontier.join(adj, frontier["node"] == adj["src"]).select(F.col("dst").alias("node")).distinct()
        frontier = _checkpoint(reached.join(seen, "node", "left_anti").select("node", F.lit(hops).alias("hops")))
        visited.append(frontier)
        if len(visited) > _ROUNDS_PER_TABLE:
            visited = [_checkpoint(reduce(DataFrame.unionByName, visited).repartition("node"))]
    return reduce(DataFrame.unionByName, visited)
