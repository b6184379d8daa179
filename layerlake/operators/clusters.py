"""Clusters of shapes that stand close together, however many stand in one place.

Shapes are filed in square cells so small that all shapes in one cell are neighbours,
so the work is done on cells, not on pairs of shapes. A shape links the cells that it
passes through. Cells next to each other are linked if their outermost edges are close
enough, which settles nearly all crowded places. Only where two cells still belong to
different clusters are all their edges compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import stored
from .components import connected_components

#: Cell numbers of both axes share one long; a row of cells is this far from the next.
ROW = 1 << 32
#: Half of the cells around a cell whose shapes can be close enough, as differences of the cell number.
AROUND = [dx * ROW + dy for dx in range(0, 3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
#: Distances are exact up to the rounding of the coordinates, in metres.
ROUNDING = 1e-9


def _cell(x: Column, y: Column, size: float) -> Column:
    return F.floor(x / size) * ROW + F.floor(y / size)


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("ax"), y.alias("ay"), x.alias("bx"), y.alias("by"))


def _filed_edges(shapes: DataFrame, size: float) -> DataFrame:
    """(anchor, cell, edge): every edge in the cells it passes, and the cell centres inside each polygon.

    An edge is cut into pieces of at most half a cell, each filed by its middle, but
    compared as a whole, so that cutting rounds nothing.
    """
    points = F.transform("g.reps", lambda p: _point(p["x"], p["y"]))
    edges = shapes.select("anchor", F.explode(F.concat("g.edges", points)).alias("edge"))
    width, height = F.col("edge.bx") - F.col("edge.ax"), F.col("edge.by") - F.col("edge.ay")
    pieces = F.greatest(F.ceil(F.hypot(width, height) / (size / 2)), F.lit(1))
    edges = edges.withColumn("n", pieces).withColumn("i", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    along = (F.col("i") - 0.5) / F.col("n")
    middle = _cell(F.col("edge.ax") + along * width, F.col("edge.ay") + along * height, size)

    rows = F.sequence(F.floor(F.col("g.miny") / size), F.floor(F.col("g.maxy") / size))
    ground = shapes.where("g.dim = 2").select("anchor", "g.edges", "g.minx", "g.maxx", F.explode(rows).alias("row"))
    y = (F.col("row") + 0.5) * size
    inside = F.filter(
        F.sequence(F.floor(F.col("minx") / size), F.floor(F.col("maxx") / size)),
        lambda i: G.point_in_polygon((i + 0.5) * size, y, F.col("edges")),
    )
    x = (F.col("column") + 0.5) * size
    ground = ground.select("anchor", "row", F.explode(inside).alias("column"))
    return edges.select("anchor", middle.alias("cell"), "edge").unionByName(
        ground.select("anchor", (F.col("column") * ROW + F.col("row")).alias("cell"), _point(x, y).alias("edge"))
    )


def _with_component(df: DataFrame, node: str, components: DataFrame, name: str) -> DataFrame:
    """Adds the component of ``node``; a node without links is its own."""
    found = components.select(F.col("node").alias(node), F.col("component").alias("__c"))
    return df.join(found, node, "left").withColumn(name, F.coalesce("__c", node)).drop("__c")


def cluster_shapes(shapes: DataFrame, gap: float) -> DataFrame:
    """(fid, cluster, members): shapes that can be reached from one another in steps of at most ``gap``.

    ``shapes`` has a unique ``fid`` and the prepared, non-empty geometry ``g``. The
    distance is that between the closest points of two shapes. ``cluster`` is the
    smallest ``fid`` of the cluster and ``members`` its number of shapes.
    """
    if gap <= 0:
        raise ValueError("gap must be positive")
    limit, size = gap + ROUNDING, gap / math.sqrt(2)
    first = F.col("g.verts")[0]
    shapes = shapes.select("fid", "g", _cell(first["x"], first["y"], size).alias("anchor"))
    anchors = stored(shapes.select("fid", "anchor"))
    filed = stored(_filed_edges(shapes, size).distinct())
    edges = filed.select("cell", "edge").distinct()

    sides = [pick("edge", by) for by in ("edge.ax", "edge.ay") for pick in (F.min_by, F.max_by)]
    cells = stored(edges.groupBy("cell").agg(F.array_distinct(F.array(*sides)).alias("outer")))
    others = cells.select(F.col("cell").alias("other"), F.col("outer").alias("other_outer"))
    around = F.explode(F.array(*[F.col("cell") + F.lit(step) for step in AROUND]))
    close = F.exists("outer", lambda e: F.exists("other_outer", lambda g: G.edge_distance(e, g) <= limit))
    pairs = stored(cells.withColumn("other", around).join(others, "other").select("cell", "other", close.alias("close")))
    links = filed.select("anchor", "cell").union(pairs.where("close").select("cell", "other"))
    components = connected_components(links)

    apart = _with_component(_with_component(pairs.where("NOT close"), "cell", components, "a"), "other", components, "b")
    compared = apart.where("a != b").join(edges, "cell").join(edges.select(F.col("cell").alias("other"), F.col("edge").alias("other_edge")), "other")
    late = connected_components(compared.where(G.edge_distance(F.col("edge"), F.col("other_edge")) <= limit).select("a", "b").distinct())

    placed = _with_component(_with_component(anchors, "anchor", components, "a"), "a", late, "place").select("fid", "place")
    clusters = placed.groupBy("place").agg(F.min("fid").alias("cluster"), F.count("*").alias("members"))
    return placed.join(clusters, "place").select("fid", "cluster", "members")
