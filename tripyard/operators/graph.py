"""Zone graph analytics: weighted PageRank and connected components.

The trip fact is first reduced to a weighted edge list, one row per directed
zone pair (an aggregation with map-side combine); the iterations then run on
that edge list as DataFrame joins and aggregations. The per-node state
(ranks, labels) has one row per zone and is joined to the edges each round;
Spark's size check decides whether it is broadcast. Lineage is cut with
``DataFrame.checkpoint`` (the session's shared checkpoint folder) every few
rounds so plans stay small and a lost executor recomputes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import checkpoint_root


def trip_edges(fact: DataFrame) -> DataFrame:
    """Directed weighted edges ``(src, dst, weight)``: trips from pickup to dropoff zone."""
    return (fact.groupBy(F.col("pu_zone_id").alias("src"), F.col("do_zone_id").alias("dst"))
                .agg(F.count(F.lit(1)).alias("weight")))


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
                 .unionByName(edges.select(F.col("dst").alias("node"))).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 500, rounds_per_job: int = 15) -> DataFrame:
    """Weighted PageRank over ``(src, dst, weight)`` edges; returns ``(node, score)``.

    Each node passes ``damping`` of its score along its out-edges in
    proportion to weight; the remaining mass (teleport, plus the share of
    nodes without out-edges) is spread uniformly, so scores always sum to 1.
    Iterates until the L1 change of one round is at most ``tol``, and raises
    when ``max_iter`` rounds don't reach that.

    What is spread uniformly is the same for all nodes, so it only scales the
    scores. Each round therefore adds a constant, and the scores are brought to
    sum 1 at the end; no round has to add up all nodes.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    probs = (edges.join(out_w, "src")
                  .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
                  .checkpoint())
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score"))

    def one_round(r: DataFrame) -> DataFrame:
        contrib = (probs.join(r.withColumnRenamed("node", "src"), "src")
                        .groupBy(F.col("dst").alias("node"))
                        .agg(F.sum(F.col("score") * F.col("p")).alias("_c")))
        return (nodes.join(contrib, "node", "left")
                     .select("node", (F.lit(damping) * F.coalesce("_c", F.lit(0.0)) + F.lit(1.0 / n)).alias("score")))

    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(rounds_per_job - 1):
            prev = one_round(prev)
        # Both of the last two rounds are stored, so the convergence check
        # reads them instead of recomputing the batch of rounds.
        prev = prev.checkpoint()
        nxt = one_round(prev).checkpoint()
        done += rounds_per_job
        delta = (nxt.join(prev.withColumnRenamed("score", "_prev"), "node")
                    .agg(F.sum(F.abs(F.col("score") - F.col("_prev"))).alias("d")).first()["d"])
        ranks = nxt
        if delta <= tol:
            total = ranks.agg(F.sum("score")).first()[0]
            return ranks.select("node", (F.col("score") / total).alias("score"))
    raise RuntimeError(f"scores still change by {delta} after {done} rounds")


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Zones ranked by weighted PageRank of the trip graph, with trip counts in and out."""
    edges = trip_edges(fact).checkpoint()
    scores = pagerank(edges, damping, tol)
    outs = edges.groupBy(F.col("src").alias("zone_id")).agg(F.sum("weight").alias("out_trips"))
    ins = edges.groupBy(F.col("dst").alias("zone_id")).agg(F.sum("weight").alias("in_trips"))
    # Scores equal within 1e-12 share a bucket and are then ordered by zone id.
    order = Window.orderBy(F.desc(F.round("score", 12)), "zone_id")
    return (scores.withColumnRenamed("node", "zone_id")
                  .join(outs, "zone_id", "left").join(ins, "zone_id", "left")
                  .select(F.col("zone_id").cast("int"), "score",
                          F.coalesce("out_trips", F.lit(0)).cast("long").alias("out_trips"),
                          F.coalesce("in_trips", F.lit(0)).cast("long").alias("in_trips"))
                  .withColumn("rank", F.row_number().over(order).cast("int"))
                  .orderBy("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its undirected connected component.

    ``nodes`` has a column ``node``; ``edges`` columns ``src`` and ``dst``.
    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    checkpoint_root(nodes.sparkSession)
    links = (edges.select("src", "dst")
                  .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        offered = (links.join(labels.withColumnRenamed("node", "src"), "src")
                        .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_offer")))
        nxt = (labels.join(offered, "node", "left")
                     .select("node", F.least("label", F.coalesce("_offer", "label")).alias("label"),
                             (F.col("_offer") < F.col("label")).alias("_changed"))
                     .checkpoint())
        changed = nxt.where(F.col("_changed")).limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            return labels


def zone_reachability(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Connected components of the undirected trip graph over every dimension zone."""
    nodes = dim_zone.select(F.col("zone_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = trip_edges(fact)
    labels = connected_components(nodes, edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("component_id"))
    return (labels.select(F.col("node").cast("int").alias("zone_id"),
                          F.col("label").cast("int").alias("component_id"))
                  .withColumn("component_size", size.cast("long"))
                  .orderBy("zone_id"))
