"""Network analytics on the station graph: weighted PageRank and connected
components, as iterative DataFrame jobs.

Each round is a join of the current node values with the edge list and a
grouped aggregate, all distributed. Every few rounds the values are
checkpointed to the shared checkpoint folder: that cuts the plan's lineage
(so planning time stays flat) and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.workspace import run_folder

DAMPING = 0.85


def trip_edges(trips: DataFrame) -> DataFrame:
    """Directed station edges (src, dst, w): trips between distinct stations."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
                        & (F.col("start_station_id") != F.col("end_station_id")))
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def _extrapolate(x0: DataFrame, x1: DataFrame, x2: DataFrame) -> DataFrame:
    """Aitken's delta-squared step on three consecutive iterates, per node.

    Where the sequence behaves geometrically this jumps close to the limit;
    where the denominator vanishes or the estimate is not positive the last
    iterate is kept. The iteration continues from the result, so the limit
    (and the stopping test) are unchanged; only fewer rounds are needed.
    """
    j = (x0.select("dst", F.col("x").alias("a"))
         .join(x1.select("dst", F.col("x").alias("b")), "dst")
         .join(x2.select("dst", F.col("x").alias("c")), "dst"))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    den = c - F.lit(2.0) * b + a
    est = F.when(F.abs(den) > 1e-18, c - (c - b) * (c - b) / den).otherwise(c)
    return j.select("dst", F.when(est > 0, est).otherwise(c).alias("x"))


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
             rounds_per_check: int = 10) -> DataFrame:
    """Weighted PageRank of the nodes of ``edges`` (src, dst, w).

    r(v) = (1 - d)/N + d * (sum over u of r(u) w(u,v)/W(u) + D/N), where D
    is the rank held by nodes without out-edges; ranks sum to 1.

    With uniform teleport and dangling mass spread uniformly, r is the
    normalized solution of x = (1 - d)/N + d * P^T x, where dangling nodes
    simply leak. Iterating that needs no global sum per round, so rounds
    chain as plain join + aggregate steps and one sum normalizes at the
    end. The transition table is hash-partitioned by destination once, so
    each round's aggregate needs no shuffle of it; the rank vector (one
    value per node) is broadcast when its size allows. Nodes without
    in-edges keep the teleport value, so a round is one map-side join and
    one aggregate.

    Every ``rounds_per_check`` rounds the last three iterates are
    checkpointed, the one-round L1 change is tested against ``tol``, and
    an Aitken extrapolation (as used to accelerate PageRank by Kamvar et
    al., 2003) restarts the iteration near the limit. Each round shrinks the
    change by ``damping`` at least, so the loop ends without a round limit.
    Returns (node, rank).
    """
    from pyspark import StorageLevel

    from spokes.operators.small_side import broadcast_if_small
    from spokes.workspace import shared_root

    shared_root(edges.sparkSession)
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    # Hash-partitioned by destination and kept in a persisted cache (which,
    # unlike a checkpoint, remembers its partitioning): every round's
    # aggregate by destination then needs no shuffle. Its lineage starts at
    # the checkpointed edges, so a lost block is cheap to rebuild.
    probs = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
             .repartition("dst").persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (probs.select(F.col("src").alias("node"))
             .union(probs.select(F.col("dst").alias("node"))).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    small = broadcast_if_small(nodes) is not nodes
    teleport = F.lit((1 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        # x holds nodes with in-edges; every other node stays at the teleport value.
        src_x = x.select(F.col("dst").alias("src"), F.col("x").alias("_x"))
        joined = probs.join(F.broadcast(src_x) if small else src_x, "src", "left")
        return (joined.groupBy("dst")
                .agg((teleport + F.lit(damping) * F.sum(F.coalesce(F.col("_x"), teleport) * F.col("p")))
                     .alias("x")))

    x = probs.select("dst").distinct().withColumn("x", teleport).checkpoint()
    while True:
        for _ in range(max(0, rounds_per_check - 3)):
            x = step(x)
        # The block's first iterate is checkpointed to the shared folder; the
        # next two are only cached, since rebuilding them is one round each.
        x8 = x.checkpoint()
        x9 = step(x8).persist(StorageLevel.MEMORY_AND_DISK)
        x10 = step(x9).persist(StorageLevel.MEMORY_AND_DISK)
        change = (x10.join(x9.withColumnRenamed("x", "_old"), "dst")
                  .agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0])
        if change is None or change < tol:
            x = x10.checkpoint()
            x9.unpersist()
            x10.unpersist()
            break
        x = _extrapolate(x8, x9, x10).checkpoint()
        x9.unpersist()
        x10.unpersist()
    full = (nodes.join(x.withColumnRenamed("dst", "node"), "node", "left")
            .select("node", F.coalesce(F.col("x"), teleport).alias("x"))).checkpoint()
    probs.unpersist()
    total = full.agg(F.sum("x")).scalar()
    return full.select("node", (F.col("x") / total).alias("rank"))


def station_flow_rank(trips: DataFrame) -> DataFrame:
    """PageRank of stations over trips between different stations, with
    trips out of and into each ranked station."""
    edges = trip_edges(trips)
    ranks = pagerank(edges)
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_trips"))
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_trips"))
    return (ranks.join(outs, "node", "left").join(ins, "node", "left")
            .select(F.col("node").alias("station_id"), "rank",
                    F.coalesce("out_trips", F.lit(0)).cast("bigint").alias("out_trips"),
                    F.coalesce("in_trips", F.lit(0)).cast("bigint").alias("in_trips")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the smallest node id (in its type's order) reachable from it.

    ``nodes`` has ``node``; ``links`` has (a, b) undirected pairs. Two steps
    alternate until the links no longer change (Kiveris et al., 2014): every
    node hands its larger neighbours to its smallest one, then its smaller
    ones. Each step at least halves long paths, so a path of a million nodes
    needs some twenty rounds. A step is a grouped minimum and a join back,
    so no node's links meet in one task's memory. Links are written to the
    shared work folder after each round. Returns (node, component).
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    # (a, b) with a > b from here on.
    edges = written(links.where(F.col("a") != F.col("b"))
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    before, now, rounds = None, state(edges), 0
    while now != before:
        rounds += 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .where(F.col("a") != F.col("b")))
        edges = written(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), str(rounds))
        before, now = now, state(edges)
    return (nodes.select("node").distinct().join(edges.withColumnsRenamed({"a": "node", "b": "_low"}), "node", "left")
            .select("node", F.coalesce("_low", "node").alias("component")))


def station_components(trips: DataFrame) -> DataFrame:
    """Connected groups of stations linked by trips (each trip an undirected
    link); ``component`` is the group's smallest id in text order."""
    ends = (trips.select(F.col("start_station_id").alias("node"))
            .union(trips.select(F.col("end_station_id").alias("node")))
            .where(F.col("node").isNotNull()).distinct())
    links = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .select(F.col("start_station_id").alias("a"), F.col("end_station_id").alias("b")).distinct())
    comp = connected_components(ends, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("station_id"), "component",
                                                "component_size")
