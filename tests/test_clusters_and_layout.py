"""Sites of neighbouring shapes and storage by location against plain searches over all shapes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from layerlake.functions import geometry as G
from layerlake.operators.clusters import cluster_shapes
from layerlake.operators.layout import read_window, write_by_location
from layerlake.plans import spatial


def segments(shape):
    return list(zip(shape, shape[1:])) or [(shape[0], shape[0])]


def point_to_segment(p, a, b):
    vx, vy = b[0] - a[0], b[1] - a[1]
    whole = vx * vx + vy * vy
    t = min(1.0, max(0.0, ((p[0] - a[0]) * vx + (p[1] - a[1]) * vy) / whole)) if whole else 0.0
    return math.hypot(p[0] - a[0] - t * vx, p[1] - a[1] - t * vy)


def side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def inside(p, ring):
    hits = 0
    for a, b in zip(ring, ring[1:]):
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            hits += 1
    return hits % 2 == 1


def apart(s, t):
    """Shortest distance of two shapes; a shape is a list of positions, closed for polygons."""
    for one, other in ((s, t), (t, s)):
        if len(other) > 3 and other[0] == other[-1] and inside(one[0], other):
            return 0.0
    best = math.inf
    for a, b in segments(s):
        for c, d in segments(t):
            if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
                return 0.0
            best = min(best, *(point_to_segment(*x) for x in ((a, c, d), (b, c, d), (c, a, b), (d, a, b))))
    return best


def wkt(shape):
    text = ", ".join(f"{x} {y}" for x, y in shape)
    if len(shape) == 1:
        return f"POINT ({text})"
    return f"POLYGON (({text}))" if len(shape) > 3 and shape[0] == shape[-1] else f"LINESTRING ({text})"


def random_shapes(rng, count, extent):
    for i in range(count):
        x, y = rng.uniform(-extent, extent), rng.uniform(-extent, extent)
        size = rng.choice([5, 20, 150])
        if i % 3 == 0:
            yield [(x, y)]
        elif i % 3 == 1:
            yield [(x, y), (x + rng.uniform(-size, size), y + size), (x + size, y)]
        else:
            yield [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def prepared(spark, shapes):
    rows = [(f"{i:04d}", wkt(s)) for i, s in enumerate(shapes)]
    return spark.createDataFrame(rows, "fid string, wkt string").select("fid", G.prepare(G.geometry_from_wkt(F.col("wkt"))).alias("g"))


def plain_clusters(shapes, gap):
    cluster = list(range(len(shapes)))
    for i, s in enumerate(shapes):
        for j in range(i):
            if cluster[i] != cluster[j] and apart(s, shapes[j]) <= gap:
                old, new = max(cluster[i], cluster[j]), min(cluster[i], cluster[j])
                cluster = [new if c == old else c for c in cluster]
    return {f"{i:04d}": (f"{c:04d}", cluster.count(c)) for i, c in enumerate(cluster)}


@pytest.mark.parametrize("gap", [7.0, 55.0])
def test_clusters_equal_a_search_of_all_pairs(spark, gap):
    shapes = list(random_shapes(random.Random(int(gap)), 150, 700))
    found = cluster_shapes(prepared(spark, shapes), gap).collect()
    assert {r.fid: (r.cluster, r.members) for r in found} == plain_clusters(shapes, gap)
    assert len(found) == len(shapes)


def test_clusters_at_the_limit_and_inside_polygons(spark):
    square = [(1000.0, 1000.0), (2000.0, 1000.0), (2000.0, 2000.0), (1000.0, 2000.0), (1000.0, 1000.0)]
    shapes = [[(0.0, 0.0)], [(30.0, 40.0)], [(80.01, 40.0)], square, [(1500.0, 1500.0)], [(1500.0, 2050.0)], [(0.0, 0.0)]]
    found = cluster_shapes(prepared(spark, shapes), 50.0).collect()
    assert {r.fid: r.cluster for r in found} == {
        "0000": "0000", "0001": "0000", "0002": "0002", "0003": "0003", "0004": "0003", "0005": "0003", "0006": "0000",
    }
    assert cluster_shapes(prepared(spark, shapes).limit(0), 50.0).collect() == []


def test_sites_hold_every_current_amenity(spark, odd):
    found = spatial.amenity_clusters(spark, odd).collect()
    assert len({r.objectid for r in found}) == len(found) > 0
    sizes = {}
    for r in found:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
    assert all(r.members == sizes[r.cluster_id] and r.cluster_id <= r.objectid for r in found)


def test_a_small_window_opens_few_files_and_loses_nothing(spark, tmp_path):
    shapes = list(random_shapes(random.Random(5), 600, 20_000)) + [[(-19_000.0, -19_000.0), (19_000.0, 19_000.0)]] + [[(1.0, 1.0)]] * 200
    rows = [(f"{i:04d}", wkt(s)) for i, s in enumerate(shapes)] + [("none", None), ("empty", "POINT EMPTY")]
    features = spark.createDataFrame(rows, "fid string, wkt string")
    path = str(tmp_path / "stored")
    write_by_location(features.select("fid", G.geometry_from_wkt(F.col("wkt")).alias("geom")), path)
    assert spark.read.parquet(f"{path}/features").count() == len(rows)
    for window in [(0.0, 0.0, 2_000.0, 2_000.0), (1.0, 1.0, 1.0, 1.0), (-9_000.0, 3_000.0, -4_000.0, 9_000.0), (90_000.0, 0.0, 90_001.0, 1.0)]:
        left, bottom, right, top = window
        frame = [(left, bottom), (right, bottom), (right, top), (left, top), (left, bottom)]
        expected = {f"{i:04d}" for i, s in enumerate(shapes) if apart(s, frame) == 0 or (left <= s[0][0] <= right and bottom <= s[0][1] <= top)}
        found = read_window(spark, path, window)
        assert sorted(r.fid for r in found.collect()) == sorted(expected)
    files = spark.read.parquet(f"{path}/index").count()
    boxes = spark.read.parquet(f"{path}/index").where("minx <= -7000 AND maxx >= -9000 AND miny <= 5000 AND maxy >= 3000")
    assert boxes.count() <= files / 4


def test_window_of_landed_features(spark, odd):
    left, bottom, right, top = spatial.MAP_WINDOW
    found = {(r.layer_name, r.feature_id) for r in spatial.features_in_window(spark, odd).collect()}
    frame = f"POLYGON (({left} {bottom}, {right} {bottom}, {right} {top}, {left} {top}, {left} {bottom}))"
    every = spatial.raw_current_geometries(spark, odd).withColumn("z", G.prepare(G.geometry_from_wkt(F.lit(frame))))
    expected = every.where(G.intersects(G.prepare(F.col("geom")), F.col("z"))).collect()
    assert found == {(r.layer_name, r.feature_id) for r in expected}
