"""Graph algorithms on edge DataFrames, one independent graph per group key.

Both algorithms repeat joins and aggregates keyed by node until a step changes
nothing more, so no graph, group or vertex set is ever collected to the driver
or to one task. Lineage is cut with reliable checkpoints in the session's shared
folder (`spark.checkpoint.dir`), so a lost executor recomputes at most the steps
since the last checkpoint. Steps are plain joins and partial aggregates, which
adaptive execution sizes from the edges left and splits where one node has a
large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir, shuffles_dropped


def checkpoint(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder, so that later steps start from there."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def observed_checkpoint(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and return the aggregates `metrics` of its rows from the same job."""
    observation = Observation()
    saved = checkpoint(df.observe(observation, *metrics))
    return saved, observation.get


def node_ids(links: DataFrame) -> DataFrame:
    """(g, node, id): each node of each group with a bigint id that follows the nodes' order.

    The distinct nodes are range-sorted on (g, node) and numbered with
    `monotonically_increasing_id`, which grows with the partition index and
    with the position inside a partition, so a smaller id means a smaller
    node within a group. The table is checkpointed so that the ids stay fixed
    if a partition is ever recomputed.
    """
    nodes = (links.select("g", F.col("a").alias("node"))
             .unionByName(links.select("g", F.col("b").alias("node")))
             .where(F.col("g").isNotNull() & F.col("node").isNotNull()).distinct())
    return checkpoint(nodes.orderBy("g", "node").withColumn("id", F.monotonically_increasing_id()))


def _link_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it sees."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")))


def _link_upwards(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    return (links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected bigint links (a, b).

    `component` is the smallest node reachable. Each round links nodes to ever
    smaller nodes of their component, first among neighbours and then upwards,
    until every node is linked to the smallest alone. Distances shrink by a
    factor per round, so a chain of n nodes takes about log n rounds. Links with
    a null end are left out; a node linked only to itself is its own component.
    """
    links = checkpoint(links.where("a IS NOT NULL AND b IS NOT NULL")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, before = links.where("a > b"), None
    state = (F.count(F.lit(1)).alias("links"),
             F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("hash"))
    while True:
        current, after = observed_checkpoint(_link_upwards(_link_neighbours(current)), *state)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node")).unionByName(links.where("a = b").selectExpr("a AS node"))
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def connected_components(edges: DataFrame, group: str, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(group, node, component, component_size) for undirected edges.

    `component` is the smallest node (by Spark's ordering, code-point order
    for strings) reachable from the node within its group. Nodes travel as
    order-preserving bigint ids (`node_ids`), which differ between groups, so
    one pass over all links serves every group; names are joined back once at
    the end. A null group or node end is left out.
    """
    links = edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b"))
    ids = node_ids(links)
    id_links = (links
                .join(ids.select("g", F.col("node").alias("a"), F.col("id").alias("_a")), ["g", "a"])
                .join(ids.select("g", F.col("node").alias("b"), F.col("id").alias("_b")), ["g", "b"])
                .select(F.col("_a").alias("a"), F.col("_b").alias("b"))
                # A node whose only links lack their other end is a component by itself.
                .unionByName(ids.select(F.col("id").alias("a"), F.col("id").alias("b"))))
    labels = checkpoint(component_labels(id_links).withColumnRenamed("node", "_id"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    names = ids.select("g", "node", F.col("id").alias("_id"))
    firsts = ids.select(F.col("node").alias("_component"), F.col("id").alias("component"))
    return (labels.join(sizes, "component").join(firsts, "component")
            .join(names, "_id")
            .select(F.col("g").alias(group), "node",
                    F.col("_component").alias("component"), "component_size"))


def rank_step(y: DataFrame, transitions: DataFrame) -> DataFrame:
    """One power-iteration step: (g, node, _n, _old, y) from (g, node, _n, y).

    `transitions` holds (g, node, dst, p) with p = damping * w / out-weight. Every
    node keeps its place with a message of amount 0 that carries its current value,
    and sends y * p along each out-edge.
    """
    kept = F.struct(F.col("node").alias("to"), F.lit(0.0).alias("amount"), F.col("y").alias("old"))
    sent = F.struct(F.col("dst").alias("to"), (F.col("y") * F.col("p")).alias("amount"),
                    F.lit(None).cast("double").alias("old"))
    messages = F.when(F.col("dst").isNull(), F.array(kept)).otherwise(F.array(kept, sent))
    return (y.join(transitions, ["g", "node"], "left").select("g", "_n", F.inline(messages))
            .groupBy("g", "to")
            .agg(F.sum("amount").alias("_in"), F.max("_n").alias("_n"), F.max("old").alias("_old"))
            .select("g", F.col("to").alias("node"), "_n", "_old", (1.0 / F.col("_n") + F.col("_in")).alias("y")))


def weighted_pagerank(edges: DataFrame, group: str, src: str = "src", dst: str = "dst",
                      weight: str = "weight", damping: float = 0.85, tolerance: float = 1e-12,
                      check_every: int = 10) -> DataFrame:
    """(group, node, score): stationary vector of a weighted random walk per group.

    With probability `damping` the walk follows an out-edge chosen in
    proportion to its weight; otherwise, and always from a node without
    out-edges, it jumps to a node of the group chosen uniformly. Scores of a
    group sum to 1.

    Because nodes without out-edges jump with the same uniform distribution as
    the random restarts, the stationary vector is the solution y of
    y = damping * P'^T y + 1/N (P' the transition matrix with those nodes'
    rows left empty), scaled to sum 1 per group. Iterating that system needs
    no group-wide sum per step: each step is one join with the transitions
    and one aggregate per node. The largest change of y shrinks by `damping` at
    every step at least; iteration ends once it is below `tolerance`, measured
    in the job that writes every `check_every`-th step.
    """
    e = checkpoint(
        edges.groupBy(F.col(group).alias("g"), F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.sum(weight).alias("w")))
    out_weight = e.groupBy("g", "src").agg(F.sum("w").alias("_out"))
    transitions = checkpoint(
        e.join(out_weight, ["g", "src"])
        .select("g", F.col("src").alias("node"), "dst",
                (F.lit(damping) * F.col("w") / F.col("_out")).alias("p")))
    nodes = (e.select("g", F.col("src").alias("node"))
             .unionByName(e.select("g", F.col("dst").alias("node"))).distinct())
    counts = nodes.groupBy("g").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    y = checkpoint(nodes.join(counts, "g").select("g", "node", "_n",
                                                   (1.0 / F.col("_n")).alias("y")))
    change = 1.0
    while change is not None and change >= tolerance:
        for _ in range(check_every):
            y = rank_step(y.drop("_old"), transitions)
        y, seen = observed_checkpoint(y, F.max(F.abs(F.col("y") - F.col("_old"))).alias("change"))
        change = seen["change"]
    # One total per group (a partial aggregate, then a join) rather than a
    # window, which would hold each group's nodes in one task.
    totals = y.groupBy("g").agg(F.sum("y").alias("_total"))
    return (y.join(totals, "g")
            .select(F.col("g").alias(group), "node", (F.col("y") / F.col("_total")).alias("score")))


def undirected(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """(g, a, b): every link of each group once in both directions, without loops or null ends."""
    ends = edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b")).where("g IS NOT NULL AND a != b")
    return checkpoint(ends.unionByName(ends.select("g", F.col("b").alias("a"), F.col("a").alias("b"))).distinct())


def closed_triangles(edges: DataFrame, group: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """(group, node, neighbours, triangles) for every linked node of an undirected graph.

    Each link points from the node with fewer neighbours to the one with more. A hub then
    has few links of its own, and pairs of neighbours are formed only over these: with m
    links, no node has more than sqrt(2 m).
    """
    links = undirected(edges, group, src, dst)
    degrees = links.groupBy("g", "a").agg(F.count(F.lit(1)).alias("n"))
    ranked = (links.join(degrees, ["g", "a"]).join(degrees.select("g", F.col("a").alias("b"), F.col("n").alias("m")), ["g", "b"])
              .where(F.struct("n", "a") < F.struct("m", "b")))
    towards = checkpoint(ranked.select("g", "a", "b"))
    pairs = (towards.join(towards.select("g", "a", F.col("b").alias("c")), ["g", "a"]).where("b < c"))
    either = towards.select("g", F.least("a", "b").alias("b"), F.greatest("a", "b").alias("c"))
    corners = (pairs.join(either, ["g", "b", "c"]).select("g", F.explode(F.array("a", "b", "c")).alias("a"))
               .groupBy("g", "a").agg(F.count(F.lit(1)).alias("triangles")))
    return (degrees.join(corners, ["g", "a"], "left")
            .select(F.col("g").alias(group), F.col("a").alias("node"), F.col("n").alias("neighbours"),
                    F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def core_levels(edges: DataFrame, group: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """(group, node, core_level) for every linked node of an undirected graph.

    The level is the greatest k for which the node belongs to a set whose members have k
    neighbours each within it. Levels start at the number of neighbours. In each round a
    node keeps the greatest k such that k neighbours have a level of k at least, until
    nothing changes. Neighbours are counted per level first, so a hub is no larger than
    its number of levels.
    """
    links = undirected(edges, group, src, dst)
    levels = checkpoint(links.groupBy("g", "a").agg(F.count(F.lit(1)).alias("level")))
    total, before = levels.agg(F.sum("level")).first()[0], None
    downwards = Window.partitionBy("g", "a").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while total != before:
        seen = (links.join(levels.withColumnRenamed("a", "b"), ["g", "b"]).groupBy("g", "a", "level").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("holds", F.least("level", F.sum("n").over(downwards))))
        levels, found = observed_checkpoint(seen.groupBy("g", "a").agg(F.max("holds").alias("level")), F.sum("level").alias("total"))
        total, before = found["total"], total
    return levels.select(F.col("g").alias(group), F.col("a").alias("node"), F.col("level").cast("int").alias("core_level"))
