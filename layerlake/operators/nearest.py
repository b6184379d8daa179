"""The nearest point of the same group for every query, where both tables grow.

The points are filed in square cells of several sizes, each with the box that its
points fill. A search goes from large cells to small ones. The farthest corner of
a cell's box bounds the nearest distance from above, so any cell whose box lies
beyond the best such bound is dropped; a few cells per query are left at each size,
however dense the points lie or how far away they are. Neither table is broadcast
unless Spark finds it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import stored

#: Cell numbers have this many bits per axis, two of which are added from one size to the next.
CELL_BITS = 24
#: Cells are small enough once none holds more points than this.
CELL_POINTS = 32


def _distance(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """(query, point, distance): the nearest point of each query's group, the smallest ``point`` in a tie.

    ``queries`` has the columns query, grp, x, y and ``points`` has point, grp, x, y.
    Rows with a NULL among group and coordinates match nothing. Queries without a
    point in their group are left out.
    """
    points = points.dropna(subset=["grp", "x", "y"]).groupBy("grp", "x", "y").agg(F.min("point").alias("point"))
    queries = queries.dropna(subset=["grp", "x", "y"])
    left, bottom, right, top = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if left is None:
        return queries.select("query", F.lit(None).cast(points.schema["point"].dataType).alias("point"), F.lit(0.0).alias("distance")).limit(0)
    unit = max(right - left, top - bottom, 1e-3) / ((1 << CELL_BITS) - 1)
    cells = {"cx": F.floor((F.col("x") - left) / unit), "cy": F.floor((F.col("y") - bottom) / unit)}
    points = stored(points.withColumns(cells))

    found, parent = queries, ["grp"]
    for shift in range(CELL_BITS - 2, -1, -2):
        cell = [F.shiftright("cx", shift).alias("cx"), F.shiftright("cy", shift).alias("cy")]
        boxes = points.groupBy("grp", *cell).agg(
            F.min("x").alias("x0"), F.min("y").alias("y0"), F.max("x").alias("x1"), F.max("y").alias("y1"), F.count("*").alias("n")
        )
        boxes = stored(boxes.withColumns({"px": F.shiftright("cx", 2), "py": F.shiftright("cy", 2)}))
        nearer = _distance(
            F.greatest(F.col("x0") - F.col("x"), F.col("x") - F.col("x1"), F.lit(0.0)),
            F.greatest(F.col("y0") - F.col("y"), F.col("y") - F.col("y1"), F.lit(0.0)),
        )
        farther = _distance(
            F.greatest(F.col("x1") - F.col("x"), F.col("x") - F.col("x0")),
            F.greatest(F.col("y1") - F.col("y"), F.col("y") - F.col("y0")),
        )
        bound = F.min("farther").over(Window.partitionBy("query"))
        found = stored(
            found.join(boxes, parent)
            .select("query", "grp", "x", "y", "cx", "cy", nearer.alias("nearer"), farther.alias("farther"))
            .withColumn("bound", bound * (1 + 1e-12))
            .where("nearer <= bound")
            .select("query", "grp", "x", "y", F.col("cx").alias("px"), F.col("cy").alias("py"))
        )
        parent = ["grp", "px", "py"]
        if boxes.agg(F.max("n")).first()[0] <= CELL_POINTS:
            break
    filed = points.select(
        "grp", F.shiftright("cx", shift).alias("px"), F.shiftright("cy", shift).alias("py"), F.col("x").alias("ox"), F.col("y").alias("oy"), "point"
    )
    distance = _distance(F.col("ox") - F.col("x"), F.col("oy") - F.col("y"))
    best = found.join(filed, parent).groupBy("query").agg(F.min(F.struct(distance.alias("distance"), "point")).alias("best"))
    return best.select("query", "best.point", "best.distance")
