"""Totals over a parent hierarchy of any depth, by pointer doubling.

Every node points to an ancestor, first its parent, and each round replaces the
pointer by that of the node it points to: after k rounds it reaches 2**k levels up.
A chain of a thousand nodes takes ten rounds. The sums grow alike: what a node knows
of its 2**k - 1 nearest levels is added to the ancestor 2**k levels up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def loops(links: DataFrame) -> DataFrame | None:
    """(node, loop) for nodes that are their own ancestor; ``loop`` is the smallest of them. None if there are none.

    ``links`` has one row (node, parent) for each node with a parent. The nodes that are
    some node's ancestor ever further up become fewer until only loops are left.
    """
    pointers, before = links.select("node", F.col("parent").alias("up")), None
    while True:
        reached = pointers.select(F.col("up").alias("node")).distinct()
        size = reached.count()
        if not size:
            return None
        if size == before:
            break
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("upper"))
        pointers, before = stored(pointers.join(further, "up").select("node", F.col("upper").alias("up"))), size
    members = stored(links.join(reached, "node", "left_semi").select("node", F.col("parent").alias("up"), F.col("node").alias("loop")))
    while True:
        further = members.select(F.col("node").alias("up"), F.col("up").alias("upper"), F.col("loop").alias("other"))
        wider = stored(members.join(further, "up").select("node", F.col("upper").alias("up"), F.least("loop", "other").alias("loop"), (F.col("other") < F.col("loop")).alias("moved")))
        members = wider.drop("moved")
        if wider.where("moved").isEmpty():
            return members.select("node", "loop")


def rollup(nodes: DataFrame) -> DataFrame:
    """(node, components, total, depth, top) for ``nodes`` (node, parent, value).

    ``components`` counts all other nodes below, ``total`` adds their values and the
    node's own. A parent that is no node counts as none. ``depth`` and ``top`` are
    NULL where the way up ends in a loop; all nodes of a loop are below each other.
    A NULL value counts as 0. Nodes must be unique and not NULL.
    """
    known = nodes.select(F.col("node").alias("parent"))
    links = stored(nodes.select("node", "parent").join(known, "parent", "left_semi"))
    in_loop = loops(links)
    if in_loop is not None:
        links = links.join(in_loop, "node", "left_anti")
    state = nodes.select("node", F.lit(1).cast("long").alias("below"), F.coalesce("value", F.lit(0.0)).alias("total"))
    state = state.join(links, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("up"), F.col("parent").isNotNull().cast("int").alias("hops"), "below", "total"
    )
    state, reach = stored(state), 1
    while not (full := state.where(F.col("hops") == reach)).isEmpty():
        gains = full.groupBy(F.col("up").alias("node")).agg(F.sum("below").alias("more"), F.sum("total").alias("added"))
        further = state.select(F.col("node").alias("up"), F.col("up").alias("upper"), F.col("hops").alias("more_hops"))
        state = stored(
            state.join(further, "up")
            .join(gains, "node", "left")
            .select(
                "node",
                F.col("upper").alias("up"),
                (F.col("hops") + F.col("more_hops")).alias("hops"),
                (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
                (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"),
            )
        )
        reach *= 2
    found = state.select("node", (F.col("below") - 1).alias("components"), "total", F.col("hops").alias("depth"), F.col("up").alias("top"))
    if in_loop is None:
        return found
    # The trees that hang from a loop were summed on their own; each node of the loop gets all of them.
    whole = found.join(in_loop, "node").groupBy("loop").agg(
        (F.sum("components") + F.count("*") - 1).alias("all_components"), F.sum("total").alias("all_total")
    )
    loop_totals = in_loop.join(whole, "loop").drop("loop")
    ends_in_loop = in_loop.select(F.col("node").alias("top"), F.lit(True).alias("endless"))
    return (
        found.join(loop_totals, "node", "left")
        .join(ends_in_loop, "top", "left")
        .select(
            "node",
            F.coalesce("all_components", "components").alias("components"),
            F.coalesce("all_total", "total").alias("total"),
            F.when(F.col("endless").isNull(), F.col("depth")).alias("depth"),
            F.when(F.col("endless").isNull(), F.col("top")).alias("top"),
        )
    )
