"""Graph algorithms as iterated DataFrame joins and aggregates.

Connected components contract the graph until no edge is left, so the number of rounds
follows the graph and is never cut short.  PageRank is a power iteration that ends when the
ranks stop moving; lineage is cut on the shared checkpoint folder every few rounds so plans
stay small and a lost executor recomputes only since the last cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import discard, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: column ``id``; ``edges``: columns ``src``, ``dst`` (undirected; both ends are
    integers).  Returns (id, component), one row per distinct node; nodes without edges are
    their own component.

    Each round hooks every node to its first neighbour (or itself) in that round's order and
    replaces the graph by its hooks.  The first order is by id, which finishes stars at once;
    later ones are pseudo-random, which shrinks long chains by a constant factor a round.
    Hubs are aggregated before the shuffle.
    """
    everyone = nodes.select("id").distinct()
    labels = component_labels(edges).withColumnRenamed("id", "__node")
    joined = everyone.join(labels, F.col("id") == F.col("__node"), "left")
    return joined.select("id", F.coalesce("component", "id").alias("component"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component) for the nodes that have an edge to another node."""
    ends = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    current = materialize(ends.where(F.col("src") != F.col("dst")).distinct())
    hooks: list[DataFrame] = []
    while not current.isEmpty():
        salt = len(hooks)
        order = (lambda c: F.col(c)) if salt == 0 else (lambda c, salt=salt: F.xxhash64(F.col(c), F.lit(salt)))
        sides = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = sides.groupBy("src").agg(F.min_by("dst", order("dst")).alias("other"), F.min(order("dst")).alias("rank"))
        parents = materialize(
            first.select(
                F.col("src").alias("id"),
                F.when(F.col("rank") < order("src"), F.col("other")).otherwise(F.col("src")).alias("parent"),
            )
        )
        hooks.append(parents)
        moved = current.join(parents.select(F.col("id").alias("src"), F.col("parent").alias("a")), "src")
        moved = moved.join(parents.select(F.col("id").alias("dst"), F.col("parent").alias("b")), "dst")
        moved = moved.where(F.col("a") != F.col("b"))
        contracted = materialize(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
        discard(current)
        current = contracted
    discard(current)
    if not hooks:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("component")).where(F.lit(False))
    roots = hooks[-1].withColumnRenamed("parent", "root")
    for parents in reversed(hooks[:-1]):
        above = roots.select(F.col("id").alias("parent"), F.col("root").alias("higher"))
        roots = parents.join(above, "parent", "left").select("id", F.coalesce("higher", "parent").alias("root"))
    roots = materialize(roots)
    for parents in hooks:
        discard(parents)
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of an undirected weighted graph; ranks sum to 1.

    ``nodes``: column ``id``; ``edges``: ``src``, ``dst``, ``weight`` with each undirected
    edge listed once.  A node's rank is (1-d)/N + d * (sum over neighbours j of
    rank_j * w_ij / W_j + dangling mass / N), where nodes without edges spread their rank
    evenly.  Nodes without edges receive nothing from edges, so they all share one rank
    given by a scalar fixed point; the iteration then runs on nodes with edges only,
    needing no action per round.  Returns (id, rank).
    """
    ids = materialize(nodes.select("id").distinct())
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    ).where(F.col("src") != F.col("dst"))
    strength = both.groupBy("src").agg(F.sum("weight").alias("W"))
    flow = materialize(
        both.join(strength, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("share"))
    )
    linked = materialize(strength.select(F.col("src").alias("id"), "W"))
    counts = ids.agg(F.count(F.lit(1))).first()[0]
    n_linked = linked.count()
    n = float(counts)
    isolated = n - n_linked
    d = damping
    base = (1.0 - d) / n
    # All isolated nodes share rank c with c = base + d * isolated * c / n.
    c = base / (1.0 - d * isolated / n) if isolated else 0.0
    constant = base + d * isolated * c / n
    total_w = linked.agg(F.sum("W")).first()[0] or 1.0
    ranks = materialize(
        linked.select("id", (F.col("W") / F.lit(total_w) * F.lit(1.0 - isolated * c)).alias("rank"))
    )
    while True:
        step = ranks
        for _ in range(check_every):
            step = (
                flow.join(step.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
                .select("id", (F.lit(constant) + F.lit(d) * F.col("inflow")).alias("rank"))
            )
        step = materialize(step)
        delta = (
            step.join(ranks.withColumnRenamed("rank", "old"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
            .first()[0]
        )
        discard(ranks)
        ranks = step
        if delta is None or delta < tolerance:
            break
    everyone = ids.join(ranks, "id", "left")
    return everyone.select("id", F.coalesce(F.col("rank"), F.lit(c)).alias("rank"))
