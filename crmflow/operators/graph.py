"""Graph operators on DataFrames: follow-the-pointer chains and connected components.

Both iterate joins until a fixed point, with no cap on rounds. Every round's
state is checkpointed into the session's shared checkpoint folder, which cuts
the growing lineage and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmflow.session import stored


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow single-target pointers to the end of each chain, by pointer jumping.

    ``edges`` has columns ``node`` (every node exactly once) and ``target``
    (NULL for a chain end). Returns node, root and hops: the first node reached
    without a target, and the number of steps taken (0 and itself for an end).
    Nodes whose chain enters a loop get NULL root and hops.

    Each round replaces a node's pointer by its pointer's pointer, so a chain
    of length L is resolved in about log2(L) rounds. The loop stops when a
    round resolves no further node: every node still open then points at an
    open node, which only happens inside or on the way into a loop.
    """
    state = edges.select(
        "node",
        F.coalesce("target", "node").alias("cur"),
        F.when(F.col("target").isNull(), 0).otherwise(1).alias("hops"),
        F.col("target").isNull().alias("done"),
    )
    ends = state.where("done").select(F.col("node").alias("cur"), F.lit(True).alias("_end"))
    state = (state.join(ends, "cur", "left")
             .select("node", "cur", "hops", (F.col("done") | F.col("_end").isNotNull()).alias("done"))
             .checkpoint())
    n_done = state.where("done").count()
    while True:
        look = state.select(F.col("node").alias("cur"), F.col("cur").alias("_cur"),
                            F.col("hops").alias("_hops"), F.col("done").alias("_done"))
        finished = state.where("done")
        stepped = (state.where(~F.col("done")).join(look, "cur", "left")
                   .select("node", F.col("_cur").alias("cur"), (F.col("hops") + F.col("_hops")).alias("hops"),
                           F.col("_done").alias("done")))
        state = finished.unionByName(stepped).checkpoint()
        new_done = state.where("done").count()
        if new_done == n_done:
            break
        n_done = new_done
    return state.select("node", F.when(F.col("done"), F.col("cur")).alias("root"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


def link_components(links: DataFrame) -> DataFrame:
    """Connected components of the graph with one link per row of ``u`` and ``v``.

    Returns node and component, the smallest node of its group, for every node
    with a link to another one. Each round hooks every node to the first of
    itself and its neighbours in an order shuffled anew, then contracts the
    graph: a link joins what its ends were hooked to, and links within one node
    go. The shuffled order shrinks long chains by a constant share a round too.
    When no link is left, following the hooks gives the groups. Neighbour minima
    combine map-side and the state is stored between rounds, so a node with very
    many links neither gathers them in one task nor stops Spark from splitting
    its join.
    """
    links = (links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
             .where(F.col("u") != F.col("v")).distinct())
    links = stored(links, "links")
    hooks = []
    while not links.isEmpty():
        def ranked(c: str):
            return F.struct(F.xxhash64(F.lit(len(hooks)), F.col(c)).alias("rank"), F.col(c).alias("node"))

        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hook = stored(both.groupBy("u").agg(F.min(ranked("v")).alias("low"))
                      .select(F.col("u").alias("node"), F.least(ranked("u"), "low")["node"].alias("root")), "hooks")
        hooks.append(hook)
        ends = [hook.select(F.col("node").alias(c), F.col("root").alias(f"_{c}")) for c in ("u", "v")]
        links = stored(links.join(ends[0], "u").join(ends[1], "v").where(F.col("_u") != F.col("_v"))
                       .select(F.least("_u", "_v").alias("u"), F.greatest("_u", "_v").alias("v")).distinct(), "links")
    if not hooks:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = hooks[0]
    for hook in hooks[1:]:
        step = hook.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(step, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    roots = stored(roots, "roots")
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest, "root").select("node", "component")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Connected groups of items that share any key.

    ``memberships`` has columns ``item`` and ``key`` (one row per item and key
    it carries). Returns item and component, the smallest item of its group.

    Each key first becomes a star: every item carrying it is linked to the
    key's smallest item (a per-key minimum, combined map-side, so a key shared
    by a large share of all items never yields all pairs).
    """
    pairs = stored(memberships.select("item", "key").distinct(), "memberships")
    key_min = stored(pairs.groupBy("key").agg(F.min("item").alias("v")), "key-minima")
    labels = link_components(pairs.join(key_min, "key").select(F.col("item").alias("u"), "v"))
    return (pairs.select("item").distinct().join(labels.withColumnRenamed("node", "item"), "item", "left")
            .select("item", F.coalesce("component", "item").alias("component")))
