"""Features stored by location, so that a map window opens few files.

Features are sorted along a space-filling curve, which keeps neighbours together,
and cut into files of equal numbers of rows: a crowded park fills many files, empty
land none. A small index holds the box that each file's features fill. Reading a
window looks up the files whose boxes meet it; Spark prunes all others as partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import stored

#: Positions along the curve have this many bits per axis.
CURVE_BITS = 16
#: Features wider than this, in metres, are filed apart by size, so that they don't widen the boxes of others.
SMALL = 1000.0
ROWS_PER_FILE = 100_000
LEAST_FILES = 32
BOX = ("minx", "miny", "maxx", "maxy")


def _spread(n: Column) -> Column:
    """The lower 16 bits of ``n``, each followed by an empty bit."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        n = n.bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return n


def write_by_location(features: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = LEAST_FILES) -> None:
    """Write ``features`` with their geometry ``geom`` to ``path``/features and the files' boxes to ``path``/index.

    Features without a position are stored too, in files that no window opens.
    """
    g = G.prepare(F.col("geom"))
    boxed = features.withColumn("__g", g).select(*features.columns, *[F.col(f"__g.{c}").alias(c) for c in BOX])
    boxed = stored(boxed)  # the cuts between files must not move if a task runs again
    left, bottom, right, top, rows = boxed.agg(F.min("minx"), F.min("miny"), F.max("maxx"), F.max("maxy"), F.count("*")).first()
    unit = max((right or 0.0) - (left or 0.0), (top or 0.0) - (bottom or 0.0), 1.0) / ((1 << CURVE_BITS) - 1)
    x = F.floor(((F.col("minx") + F.col("maxx")) / 2 - F.lit(left or 0.0)) / unit)
    y = F.floor(((F.col("miny") + F.col("maxy")) / 2 - F.lit(bottom or 0.0)) / unit)
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"), F.lit(SMALL))
    order = {
        "__size": F.ceil(F.log2(extent / SMALL)),
        "__curve": _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1)),
        "__tie": F.xxhash64(*[c for c in features.columns if c != "geom"]),  # cuts a crowd at one place too
    }
    files = max(least_files, -(-rows // rows_per_file))
    cut = boxed.withColumns(order).repartitionByRange(files, *order).withColumn("file", F.spark_partition_id()).drop(*order)
    cut.write.partitionBy("file").parquet(f"{path}/features")
    written = features.sparkSession.read.parquet(f"{path}/features")
    index = written.groupBy("file").agg(*[(F.min if c.startswith("min") else F.max)(c).alias(c) for c in BOX])
    index.coalesce(1).write.parquet(f"{path}/index")


def _meets(window: tuple[float, float, float, float]) -> Column:
    left, bottom, right, top = window
    return (F.col("minx") <= right) & (F.col("maxx") >= left) & (F.col("miny") <= top) & (F.col("maxy") >= bottom)


def read_window(spark: SparkSession, path: str, window: tuple[float, float, float, float]) -> DataFrame:
    """The stored features with at least one point in ``window`` (left, bottom, right, top), edges included.

    The numbers of the files to open, one for each 100,000 features in and near the
    window, are fetched first, so that the scan lists no other file.
    """
    left, bottom, right, top = map(float, window)
    files = [r.file for r in spark.read.parquet(f"{path}/index").where(_meets(window)).select("file").collect()]
    stored_features = spark.read.parquet(f"{path}/features")
    frame = F.lit(f"POLYGON (({left} {bottom}, {right} {bottom}, {right} {top}, {left} {top}, {left} {bottom}))")
    inside = G.intersects(F.col("__g"), F.col("__frame"))
    found = stored_features.where(F.col("file").isin(files) & _meets(window))
    found = found.withColumns({"__g": G.prepare(F.col("geom")), "__frame": G.prepare(G.geometry_from_wkt(frame))})
    return found.where(inside).drop("__g", "__frame", "file", *BOX)
