"""Graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point.  Every few rounds
the current state is checkpointed into the shared checkpoint folder, which
cuts the lineage (plans stay small, and a lost executor only repeats work
since the last checkpoint) and measures convergence with one small action.
"""
from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caratflow.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.
    The rows are kept while being written, so the plan runs once."""
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    ``pairs`` has two columns of one type, the ends of each link.  Returns
    (node, component) for every node with a link to another one, except that
    the smallest node of a component is left out (it labels itself).

    Rounds alternate two steps.  The large-star step links every larger
    neighbour of a node to the smallest node it sees; the small-star step does
    the same for the smaller neighbours.  Long chains halve again and again
    until each component is one star, which a further round leaves unchanged.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = _checkpoint(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                        .filter("node <> low").distinct())
    state = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()) != state:
        state = now
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.join(lowest, "node").filter("low > node")
                 .select(F.col("low").alias("node"), F.col("m").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(lowest, "node").filter("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        edges = _checkpoint(small.union(lowest.select("node", F.col("m").alias("low"))).distinct())
    return edges.select("node", F.col("low").alias("component"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``node``; ``links`` has (``node``, ``group``): nodes that
    share a group are linked.  A group links its nodes to its smallest one, so
    it never expands into all its pairs.  Returns (node, component,
    component_size).
    """
    links = links.select("node", "group").distinct()
    smallest = links.groupBy("group").agg(F.min("node").alias("first"))
    labels = components_of_pairs(links.join(smallest, "group").select("node", "first"))
    labels = (nodes.select("node").distinct().join(labels, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component").select(
        "node", "component", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 1000,
             rounds_per_check: int = 20) -> DataFrame:
    """PageRank over weighted edges (src, dst, weight).

    Nodes are the edge endpoints; teleport is uniform; a node without
    out-edges spreads its rank uniformly.  Ranks sum to 1.

    Dangling rank and teleport both add a uniform vector, so the fixed point
    is proportional to that of the leaky iteration
    ``x <- (1 - d)/N + d * P^T x`` (no redistribution); ranks are that fixed
    point divided by its sum.  A round is then one join with the edges and
    one aggregation, with no global term, and several rounds run as one plan
    between checkpoints.  Stops when a round changes the ranks by less than
    ``tol`` in total, and raises if that takes more than ``max_rounds``.
    Returns (node, rank).
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    e = _checkpoint(e.join(out, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    nodes = _checkpoint(e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
                        .distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    x = _checkpoint(nodes.withColumn("x", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"ranks still change by more than {tol} after {rounds} rounds")
        prev = x
        for _ in range(rounds_per_check):
            contrib = (e.join(x.withColumnRenamed("node", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("x") * F.col("p")).alias("c")))
            x = (nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                 .select("node", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("x")))
            rounds += 1
        x = _checkpoint(x)
        # the change of the last round is at most the change over the batch
        delta = (x.join(prev.withColumnRenamed("x", "old"), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("old")))).first()[0])
        if delta is None or delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
