"""How much area a set of shapes covers at least once, and at least twice.

The plane is cut into upright strips at every vertex, and again wherever two edges
cross inside a strip. Within a strip no edges cross any more, so they have an
order from bottom to top; going up, each edge enters or leaves a shape, and the
running count is the number of shapes that cover the ground up to the next edge.
Strips are independent of each other, so the count runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import stored

#: Edges that pass each other by less than this, in metres, do not cross: they share a border up to rounding.
TOUCHING = 1e-6


def _height(at: Column) -> Column:
    """The height of the edge (x1, y1, x2, y2) at ``at``."""
    return F.col("y1") + (F.col("y2") - F.col("y1")) * (at - F.col("x1")) / (F.col("x2") - F.col("x1"))


def _between_cuts(edges: DataFrame, cuts: DataFrame, key: list[str]) -> DataFrame:
    """The edges cut at every x in ``cuts`` (key, x) that they pass; their ends must be cuts."""
    order = Window.partitionBy(*key).orderBy("x")
    numbered = cuts.distinct().select(*key, "x", F.row_number().over(order).alias("n"), F.lead("x").over(order).alias("next"))
    numbered = stored(numbered)
    first = numbered.select(*key, F.col("x").alias("x1"), F.col("n").alias("first"))
    last = numbered.select(*key, F.col("x").alias("x2"), F.col("n").alias("last"))
    spans = edges.join(first, [*key, "x1"]).join(last, [*key, "x2"])
    pieces = spans.withColumn("n", F.explode(F.sequence("first", F.col("last") - 1))).drop("first", "last")
    pieces = pieces.join(numbered.select(*key, "n", F.col("x").alias("low"), F.col("next").alias("high")), [*key, "n"])
    others = [c for c in edges.columns if c not in (*key, "x1", "y1", "x2", "y2")]
    ends = {"x1": F.col("low"), "y1": _height(F.col("low")), "x2": F.col("high"), "y2": _height(F.col("high"))}
    return pieces.select(*key, *(c.alias(n) for n, c in ends.items()), *others)


def covered_areas(edges: DataFrame) -> DataFrame:
    """(grp, once, twice, framed, frame): areas covered by the shapes of each group.

    ``edges`` has grp, ax, ay, bx, by, in the direction that keeps the shape on the
    left, and ``framing``, true for the edges of the frame. ``once`` and ``twice`` are
    covered by at least one and two shapes, ``frame`` by the frame, and ``framed`` by
    both it and a shape. A shape may have holes but must not overlap itself.
    """
    entering = F.when(F.col("bx") > F.col("ax"), 1).otherwise(-1)
    ahead = F.col("bx") > F.col("ax")
    upright = edges.where("ax != bx").select(
        "grp",
        *(F.when(ahead, F.col(a)).otherwise(F.col(b)).alias(n) for n, a, b in (("x1", "ax", "bx"), ("y1", "ay", "by"), ("x2", "bx", "ax"), ("y2", "by", "ay"))),
        F.when(~F.col("framing"), entering).otherwise(0).alias("shapes"),
        F.when(F.col("framing"), entering).otherwise(0).alias("frames"),
    )
    upright = stored(upright)
    vertices = upright.select("grp", F.col("x1").alias("x")).union(upright.select("grp", F.col("x2").alias("x")))
    strips = stored(_between_cuts(upright, vertices, ["grp"]).withColumn("strip", F.col("x1")))

    borders = strips.groupBy("grp", "strip", "x1", "y1", "x2", "y2").count()
    low, high = borders.alias("a"), borders.alias("b")
    left, right = F.col("b.y1") - F.col("a.y1"), F.col("a.y2") - F.col("b.y2")
    crossing = low.join(
        high,
        (F.col("a.grp") == F.col("b.grp")) & (F.col("a.strip") == F.col("b.strip")) & (left > TOUCHING) & (right > TOUCHING),
    ).select("a.grp", "a.strip", (F.col("a.x1") + (F.col("a.x2") - F.col("a.x1")) * F.try_divide(left, left + right)).alias("x"))
    crossed = stored(crossing.where("x > strip").distinct())
    whole = strips.join(crossed, ["grp", "strip"], "left_anti")
    cut = strips.join(crossed, ["grp", "strip"], "left_semi")
    ends = cut.select("grp", "strip", F.col("x1").alias("x")).union(cut.select("grp", "strip", F.col("x2").alias("x")))
    pieces = whole.unionByName(_between_cuts(cut, ends.union(crossed), ["grp", "strip"]))

    upward = Window.partitionBy("grp", "x1", "x2").orderBy(F.col("y1") + F.col("y2"))
    running = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("y1") + F.col("y2")
    ground = pieces.select(
        "grp",
        F.sum("shapes").over(running).alias("shapes"),
        F.sum("frames").over(running).alias("frames"),
        ((F.lead(middle).over(upward) - middle) / 2 * (F.col("x2") - F.col("x1"))).alias("area"),
    )
    covered = {
        "once": F.col("shapes") >= 1,
        "twice": F.col("shapes") >= 2,
        "framed": (F.col("shapes") >= 1) & (F.col("frames") >= 1),
        "frame": F.col("frames") >= 1,
    }
    return ground.groupBy("grp").agg(*(F.coalesce(F.sum(F.when(c, F.col("area"))), F.lit(0.0)).alias(n) for n, c in covered.items()))
