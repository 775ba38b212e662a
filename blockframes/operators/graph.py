"""Graph algorithms over edge tables, as rounds of joins and aggregations.

Each round is a handful of equi-joins and map-side-combining aggregations,
checkpointed so that plans stay small and a lost executor recomputes one
round. Nothing collects a vertex's neighbourhood into one row, and what is
aggregated per vertex is written before edges are joined with it. A hot vertex (one script
paid by a tenth of all outputs) then costs a partial aggregation and a
join that is split, not one giant task.

* :func:`connected_components`: the large-star / small-star algorithm of
  Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii (SoCC 2014), which
  converges in a logarithmic number of rounds on typical graphs.
* :func:`shortest_hops`: breadth-first search from seed vertices, one round
  per hop, touching only the frontier.
* :func:`pagerank`: a sum over walks of growing length, ended by a bound on what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframes.session import WorkTables, cut_lineage, cut_round, setting


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    # Written first, so that the join at a hub with very many neighbours can be split.
    low = cut_lineage(both.groupBy("u").agg(F.min("v").alias("mn")).select(
        "u", F.least("u", "mn").alias("m")))
    out = both.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("x"), F.col("m").alias("y"))
    return _undirected(out.select(F.col("x").alias("src"), F.col("y").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from the larger endpoint u to the smaller v.
    down = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = cut_lineage(down.groupBy("u").agg(F.min("v").alias("mn")).select(
        "u", F.least("u", "mn").alias("m")))
    out = (down.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
           .unionByName(low.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    return _undirected(out)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component``: the smallest node of each connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` (undirected;
    self-loops and repeats allowed). Node values only need an order.
    """
    e = cut_lineage(_undirected(edges))
    for k in range(max_rounds):
        # A round joins twice.
        nxt = cut_round(_small_star(cut_lineage(_large_star(e))), 2 * k)
        changed = (nxt.join(e, ["a", "b"], "left_anti").limit(1).count()
                   + e.join(nxt, ["a", "b"], "left_anti").limit(1).count())
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At the fixed point every edge joins a node to its component's minimum.
    labels = (e.select(F.col("b").alias("node"), F.col("a").alias("component"))
              .unionByName(e.select(F.col("a").alias("node"), F.col("a").alias("component")))
              .groupBy("node").agg(F.min("component").alias("component")))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def shortest_hops(seeds: DataFrame, edges: DataFrame, max_rounds: int = 1_000_000) -> DataFrame:
    """``node, hops``: the fewest edges from any seed, for every reachable node.

    ``seeds`` has ``node``; ``edges`` has directed ``src, dst``. Each round
    joins only the newest frontier with the edges and drops nodes already
    reached, so total work is one pass over the reachable edges.
    """
    edge_cols = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(seeds.select("node").distinct().withColumn("hops", F.lit(0).cast("bigint")))
    frontier = reached
    hop = 0
    while frontier.limit(1).count() > 0:
        hop += 1
        if hop > max_rounds:
            raise RuntimeError("search exceeded its round limit")
        nxt = (frontier.join(edge_cols.withColumnRenamed("src", "node"), "node")
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti")
               .withColumn("hops", F.lit(hop).cast("bigint")))
        frontier = cut_lineage(nxt)
        reached = reached.unionByName(frontier)
        if hop % 10 == 0:
            reached = cut_lineage(reached)
    return reached


#: Edges of one vertex that PageRank keeps together; a vertex with more is split.
PIECE_EDGES = 1_000_000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2.5e-7,
             rounds_per_check: int = 8, max_checks: int = 200) -> DataFrame:
    """``node, rank`` of the PageRank fixed point, each rank correct to about twice ``tolerance`` relative to itself.

    ``edges`` has ``src, dst``, both among ``nodes``; repeats count once. A node's rank is split
    equally over its distinct targets; the rank of nodes without out-edges is
    spread over all nodes.

    All nodes get that spread rank alike, so it only scales the result: ranks are proportional to
    ``1 + inflow``, where ``inflow`` is what arrives over edges if every node starts with 1. Only nodes
    that pass rank on take part in the rounds; the others get theirs at the end. Edges
    lie partitioned by their source throughout, so a round shuffles one sum per node.

    A round adds the walks that are one edge longer. Per node, these add ``change``. If one more
    round multiplies every node's change by between ``low`` and ``high``, so does each later one
    at least and at most, so all that is still to come lies between two geometric series. Their mean is added and
    the rounds end once half their difference is small enough.
    """
    spark, work = edges.sparkSession, WorkTables()
    # Nodes may be long scripts; rounds join and shuffle numbers instead.
    numbered = cut_lineage(nodes.select(F.col("node").alias("name")).distinct().withColumn("node", F.monotonically_increasing_id()))
    e = edges.select("src", "dst").distinct()
    for end in ("src", "dst"):
        e = e.withColumnRenamed(end, "name").join(numbered, "name").drop("name").withColumnRenamed("node", end)
    e = cut_lineage(e)
    sources = cut_lineage(e.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
                          .withColumn("pieces", F.ceil(F.col("degree") / PIECE_EDGES).cast("int")))
    links = cut_lineage(
        e.join(sources, "src").withColumn("piece", F.pmod(F.xxhash64("dst"), F.col("pieces")).cast("int")).drop("pieces")
        .join(sources.select(F.col("src").alias("dst"), F.col("pieces").alias("dst_pieces")), "dst", "left"))
    inner = (links.where("dst_pieces is not null")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "piece").persist())

    def arriving(over: DataFrame, state: DataFrame | None) -> DataFrame:
        """``node, inflow, change, pieces`` one round after ``state``."""
        if state is None:
            sent = over.withColumns({"inflow": F.lit(0.0), "change": F.lit(1.0)})
        else:
            sent = over.join(state.select(F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
                                          "inflow", "change"), ["src", "piece"], "left")
        share = damping / F.col("degree")
        return sent.groupBy(F.col("dst").alias("node")).agg(
            F.sum(share * (1 + F.coalesce("inflow", F.lit(0.0)))).alias("inflow"),
            F.sum(share * F.coalesce("change", F.lit(0.0))).alias("change"), F.max("dst_pieces").alias("pieces"))

    state = None
    for _ in range(max_checks):
        # Rounds are alike and evenly spread already, so adaptive execution would only stop to plan after each.
        # They are written rather than checkpointed, which would compute them twice.
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            for _ in range(rounds_per_check):
                state = arriving(inner, state)
            state = work.settle(state, "inflow")
            after = work.settle(arriving(inner, state), "inflow")
        ratio = F.col("change") / F.col("before")
        low, high, most = (after.join(state.select("node", F.col("change").alias("before")), "node").where("before > 0")
                           .agg(F.min(ratio), F.max(ratio), F.max(F.col("change") / (1 + F.col("inflow")))).first())
        state = after
        work.drop(state)
        if most is None:
            break
        if high < 1:
            least, greatest = low / (1 - low), high / (1 - high)
            if (greatest - least) / 2 * most <= tolerance:
                state = state.withColumn("inflow", F.col("inflow") + (least + greatest) / 2 * F.col("change"))
                break
    else:
        raise RuntimeError("pagerank did not converge")
    found = numbered.join(arriving(links, state).select("node", "inflow"), "node", "left")
    weights = cut_lineage(found.select("name", (1 + F.coalesce("inflow", F.lit(0.0))).alias("weight")))
    inner.unpersist()
    work.drop()
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select(F.col("name").alias("node"), (F.col("weight") / F.lit(total)).alias("rank"))
