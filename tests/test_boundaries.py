"""Measures on shared boundaries, ties between zones, and shapes that repeat (made-up coordinates)."""

import math
import random

from pyspark.sql import functions as F

from layerlake.functions import geometry as G
from layerlake.functions.json_text import canonical_value


def _ring(*points):
    return "((" + ", ".join(f"{x!r} {y!r}" for x, y in (*points, points[0])) + "))"


def test_a_line_on_a_slanted_shared_edge_counts_in_full_on_both_sides(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        p = (rng.uniform(390000, 410000), rng.uniform(120000, 150000))
        d = (rng.uniform(50, 900), rng.uniform(50, 900))
        q = (p[0] + d[0], p[1] + d[1])
        s, e = ((0.0, 1.0), (0.2, 0.7))[i % 2]
        a, b = ((p[0] + d[0] * t, p[1] + d[1] * t) for t in (s, e))
        line = f"LINESTRING ({a[0]!r} {a[1]!r}, {b[0]!r} {b[1]!r})"
        for side in ((p[0], q[1]), (q[0], p[1])):
            rows.append((line, "POLYGON " + _ring(p, q, side), math.dist(a, b)))
    df = spark.createDataFrame(rows, "line string, zone string, expected double").select(
        G.prepare(G.geometry_from_wkt(F.col("line"))).alias("f"),
        G.prepare(G.geometry_from_wkt(F.col("zone"))).alias("z"),
        "expected",
    )
    got = df.select(G.intersects(F.col("f"), F.col("z")).alias("meets"), G.length_inside(F.col("f"), F.col("z")).alias("n"), "expected")
    for r in got.collect():
        assert r.meets and math.isclose(r.n, r.expected, rel_tol=1e-9)


def test_json_values_compare_by_value(spark):
    texts = [('{"a": 1, "b": [1.50]}', '{"b":[1.5],"a":1.0}', True), ('{"a": 1}', '{"a": 2}', False)]
    places = [("[1.0, 2, 3]", "[1,2.0,3.00]", True), ("[1, 2, 3]", "[1, 2, 4]", False), ("[[1, 2]]", "[1, 2]", False)]
    kind = F.lit("object")
    for rows, value in ((texts, lambda c: canonical_value(F.col(c), kind)), (places, lambda c: G.coordinates_value(F.col(c)))):
        df = spark.createDataFrame(rows, "x string, y string, same boolean")
        assert df.where(value("x").eqNullSafe(value("y")) != F.col("same")).count() == 0
