"""Geometry expressions: parsing, measures, encodings, projection and pairwise tests."""

import math
import struct

import pytest
from pyspark.sql import functions as F

from layerlake.functions import geometry as G

SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"

OVERLAPS = [
    ("POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))", "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))", 25.0),
    ("POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))", "POLYGON ((0 0, 10 0, 10 5, 0 5, 0 0))", 48.0),
    ("POLYGON ((0 0, 4 0, 4 2, 2 2, 2 4, 0 4, 0 0))", "POLYGON ((1 1, 5 1, 5 5, 1 5, 1 1))", 5.0),
    ("POLYGON ((5 0, 10 5, 5 10, 0 5, 5 0))", SQUARE, 50.0),
    ("POLYGON ((0 0, 10 0, 0 10, 0 0))", "POLYGON ((0 0, 10 0, 10 10, 0 0))", 25.0),
    ("POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", "POLYGON ((0 5, 1 5, 1 6, 0 6, 0 5))", 0.0),
    (SQUARE, "MULTIPOLYGON (((5 5, 15 5, 15 15, 5 15, 5 5)), ((-5 -5, 1 -5, 1 1, -5 1, -5 -5)))", 26.0),
    ("POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0))", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))", 0.0),
]


def prepared(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    return df.select(
        "*",
        G.prepare(G.geometry_from_wkt(F.col("a"))).alias("pa"),
        G.prepare(G.geometry_from_wkt(F.col("b"))).alias("pb"),
    )


def test_overlap_areas(spark):
    df = prepared(spark, [(a, b) for a, b, _ in OVERLAPS])
    got = df.select(G.overlap_area(F.col("pa"), F.col("pb")).alias("ab"), G.overlap_area(F.col("pb"), F.col("pa")).alias("ba")).collect()
    for (_, _, want), row in zip(OVERLAPS, got):
        assert row.ab == pytest.approx(want, abs=1e-9) and row.ba == pytest.approx(want, abs=1e-9)


def test_measures_and_centroid(spark):
    rows = [
        ("POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))", SQUARE),
        ("LINESTRING (0 0, 3 4, 3 10)", SQUARE),
        ("MULTIPOINT ((1 1), (3 5))", SQUARE),
        ("POINT EMPTY", SQUARE),
        ("POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0))", SQUARE),
    ]
    got = prepared(spark, rows).select(G.area(F.col("pa")).alias("a"), G.length(F.col("pa")).alias("l"), G.centroid(F.col("pa")).alias("c")).collect()
    assert (got[0].a, got[0].l) == (96.0, 48.0) and (got[0].c.x, got[0].c.y) == pytest.approx((5.0, 5.0))
    assert (got[1].a, got[1].l) == (0.0, 11.0)
    assert got[1].c.x == pytest.approx((1.5 * 5 + 3 * 6) / 11) and got[1].c.y == pytest.approx((2 * 5 + 7 * 6) / 11)
    assert (got[2].a, got[2].l, got[2].c.x, got[2].c.y) == (0.0, 0.0, 2.0, 3.0)
    assert got[3].a is None and got[3].l is None and got[3].c is None
    assert got[4].a == 100.0  # clockwise outer ring is re-oriented


def _decode_wkb(b):
    """A small WKB reader for the test: returns (type, nested coordinate lists)."""
    def read(off):
        assert b[off] == 1
        (t,) = struct.unpack_from("<I", b, off + 1)
        off += 5
        if t == 1:
            x, y = struct.unpack_from("<2d", b, off)
            return (t, (x, y)), off + 16
        if t == 2:
            (n,) = struct.unpack_from("<I", b, off)
            pts = struct.unpack_from(f"<{2 * n}d", b, off + 4)
            return (t, list(zip(pts[::2], pts[1::2]))), off + 4 + 16 * n
        if t == 3:
            (nr,) = struct.unpack_from("<I", b, off)
            off += 4
            rings = []
            for _ in range(nr):
                (n,) = struct.unpack_from("<I", b, off)
                pts = struct.unpack_from(f"<{2 * n}d", b, off + 4)
                rings.append(list(zip(pts[::2], pts[1::2])))
                off += 4 + 16 * n
            return (t, rings), off
        (n,) = struct.unpack_from("<I", b, off)
        off += 4
        members = []
        for _ in range(n):
            m, off = read(off)
            members.append(m)
        return (t, members), off

    return read(0)[0]


def test_wkt_wkb_round_trip(spark):
    # Made-up coordinates in the test, with awkward decimals.
    geo = [
        ("Point", "[623065.187444,253988.309557,12.5]"),
        ("LineString", "[[639117.844463,253124.283719],[639144.181675,253116.885529]]"),
        ("Polygon", "[[[0.1,0.2],[10.3,0.2],[10.3,10.7],[0.1,0.2]],[[2,2],[3,2],[3,3],[2,2]]]"),
        ("MultiLineString", "[[[1,2],[3,4]],[[5,6],[7,8.000001]]]"),
        ("MultiPolygon", "[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]"),
        ("Point", "[]"),
    ]
    df = spark.createDataFrame(geo, "t string, c string").select("t", G.geometry_from_geojson(F.col("t"), F.col("c")).alias("g"))
    rows = df.select("t", "g", G.to_wkt(F.col("g")).alias("w"), G.to_wkb(F.col("g")).alias("b")).collect()
    back = spark.createDataFrame([(r.w,) for r in rows], "w string").select(G.geometry_from_wkt(F.col("w")).alias("g")).collect()
    for r, k in zip(rows, back):
        assert k.g == r.g
    assert rows[-1].w == "POINT EMPTY"
    t, xy = _decode_wkb(bytes(rows[0].b))
    assert t == 1 and xy == (623065.187444, 253988.309557)
    t, rings = _decode_wkb(bytes(rows[2].b))
    assert t == 3 and rings[0][2] == (10.3, 10.7) and len(rings) == 2
    t, members = _decode_wkb(bytes(rows[4].b))
    assert t == 6 and members[1][1][0][1] == (6.0, 5.0)
    t, xy = _decode_wkb(bytes(rows[5].b))
    assert t == 1 and all(math.isnan(v) for v in xy)


def test_pairwise_predicates(spark):
    rows = [
        ("POINT (10 5)", SQUARE),
        ("POINT (11 5)", SQUARE),
        ("POINT (10 10)", SQUARE),
        ("LINESTRING (-5 5, 15 5)", SQUARE),
        ("LINESTRING (0 0, 10 0)", SQUARE),
        ("LINESTRING (12 0, 12 10)", SQUARE),
        ("POLYGON ((2 2, 3 2, 3 3, 2 3, 2 2))", SQUARE),
        ("POLYGON ((-5 -5, 20 -5, 20 20, -5 20, -5 -5))", SQUARE),
    ]
    got = prepared(spark, rows).select(
        G.intersects(F.col("pa"), F.col("pb")).alias("x"),
        G.length_inside(F.col("pa"), F.col("pb")).alias("li"),
        G.distance(F.col("pa"), F.col("pb")).alias("d"),
    ).collect()
    assert [r.x for r in got] == [True, False, True, True, True, False, True, True]
    assert [r.li for r in got][3:6] == [10.0, 10.0, 0.0]
    assert [r.d for r in got] == [0.0, 1.0, 0.0, 0.0, 0.0, 2.0, 0.0, 0.0]


def test_projection_round_trip(spark):
    cc = G.ConformalConic()
    df = spark.createDataFrame([(610000.0, 240000.0), (670000.0, 285000.0)], "x double, y double")
    ll = df.select("x", "y", cc.inverse(F.col("x"), F.col("y")).alias("ll"))
    back = ll.select("x", "y", cc.forward(F.col("ll.longitude"), F.col("ll.latitude")).alias("p")).collect()
    for r in back:
        assert math.hypot(r.p.x - r.x, r.p.y - r.y) < 1e-6
