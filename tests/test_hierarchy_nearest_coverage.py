"""Hierarchy totals, nearest points and area coverage against plain Python."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerlake.functions.geometry import overlap_area, geometry_from_wkt, prepare
from layerlake.operators import nearest
from layerlake.operators.hierarchy import rollup
from layerlake.plans import register, spatial

NODES = "node string, parent string, value double"


def plain_rollup(rows):
    parent = {n: p for n, p, _ in rows}
    value = {n: v or 0.0 for n, _, v in rows}
    below, depth, top = defaultdict(set), {}, {}
    for node in parent:
        seen, at = [node], node
        while parent.get(at) in parent and parent[at] not in seen:
            at = parent[at]
            seen.append(at)
            below[at].add(node)
        endless = parent.get(at) in parent
        if endless and parent[at] != node:
            below[parent[at]].add(node)
        depth[node], top[node] = (None, None) if endless else (len(seen) - 1, at)
    return {n: (len(below[n] - {n}), value[n] + sum(value[b] for b in below[n] - {n}), depth[n], top[n]) for n in parent}


def rolled(spark, rows):
    found = rollup(spark.createDataFrame(rows, NODES)).collect()
    assert len(found) == len(rows)
    return {r.node: (r.components, r.total, r.depth, r.top) for r in found}


def test_rollup_of_a_chain_and_trees(spark):
    rng = random.Random(1)
    rows = [(f"c{i}", f"c{i - 1}" if i else None, float(i)) for i in range(300)]
    rows += [(f"t{i}", rng.choice([None, "gone", f"t{rng.randrange(max(i, 1))}", "t0"]), rng.choice([None, 1.0, 2.5])) for i in range(1, 200)]
    rows += [("t0", None, 4.0)]
    assert rolled(spark, rows) == plain_rollup(rows)


def test_rollup_with_loops(spark):
    rows = [("self", "self", 1.0), ("under self", "self", 2.0), ("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 4.0)]
    rows += [("x", "b", 8.0), ("y", "x", 16.0), ("z", "x", None), ("root", None, 1.0), ("leaf", "root", 1.0)]
    rows += [(f"r{i}", f"r{(i + 1) % 12}", 1.0) for i in range(12)]
    assert rolled(spark, rows) == plain_rollup(rows)
    assert rolled(spark, rows)["x"] == (2, 24.0, None, None)


def test_asset_rollup_keeps_the_whole_value(spark, odd):
    found = register.asset_value_rollup(spark, odd).collect()
    assets = {}
    for r in spark.read.parquet(f"{odd}/asset_register.parquet").collect():
        if r.CODE not in assets or assets[r.CODE][0] < r.LAST_UPDATE_TS:
            assets[r.CODE] = (r.LAST_UPDATE_TS, r.PARENT, r.ASSET_VALUE)
    want = plain_rollup([(code, a[1], a[2]) for code, a in assets.items()])
    got = {r.code: (r.components, r.total_value, r.depth, r.top) for r in found}
    assert got.keys() == want.keys()
    for code, (components, total, depth, top) in want.items():
        assert got[code] == (components, pytest.approx(total), depth, top)


def test_nearest_points_match_an_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 2)
    rng = random.Random(2)

    def place(near):
        return float(rng.randint(0, 9) if near else rng.randint(0, 100_000))

    points = [(f"p{i}", rng.choice("aab"), place(i % 3), place(i % 3)) for i in range(400)] + [("far", "c", 9e6, -9e6), ("lost", "a", None, 1.0)]
    queries = [(i, rng.choice(["a", "b", "c", "d", None]), place(i % 2), place(i % 2)) for i in range(200)] + [(999, "a", None, 0.0)]
    want = {}
    for query, group, x, y in queries:
        found = [(math.sqrt((px - x) ** 2 + (py - y) ** 2), p) for p, g, px, py in points if x is not None and px is not None and g == group]
        if found:
            want[query] = min(found)
    got = nearest.nearest_points(
        spark.createDataFrame(queries, "query long, grp string, x double, y double"),
        spark.createDataFrame(points, "point string, grp string, x double, y double"),
    )
    assert {r.query: (r.distance, r.point) for r in got.collect()} == want


def test_nearest_points_without_points(spark):
    queries = spark.createDataFrame([(1, "a", 0.0, 0.0)], "query long, grp string, x double, y double")
    assert nearest.nearest_points(queries, spark.createDataFrame([], "point string, grp string, x double, y double")).count() == 0


def test_link_proposals_match_an_exhaustive_search(spark, odd):
    proposals = {r.code: (r.objectid, r.distance) for r in register.register_link_proposals(spark, odd).collect()}
    unmatched = register.register_unmatched(spark, odd).collect()
    assert proposals.keys() == {r.id for r in unmatched if r.side == "asset"}
    free = {r.id for r in unmatched if r.side == "feature"}
    current = spatial.bronze_current(spark, odd, ["CATEGORY", "X", "Y"]).collect()
    assets = {a.CODE: a for a in register.asset_register_current(spark, odd).collect()}
    for code, found in proposals.items():
        a, options = assets[code], []
        for f in current:
            if f.OBJECTID in free and None not in (f.X, f.Y, a.XLOCATION, a.YLOCATION, f.CATEGORY, a.CATEGORY):
                if f.CATEGORY.strip(" ").lower() == a.CATEGORY.strip(" ").lower():
                    options.append((math.sqrt((f.X - a.XLOCATION) ** 2 + (f.Y - a.YLOCATION) ** 2), f.OBJECTID))
        distance, objectid = min(options, default=(None, None))
        assert found == (objectid, distance)


def box(x1, y1, x2, y2, hole=None):
    rings = [(x1, y1, x2, y2)] + ([hole] if hole else [])
    return "POLYGON (" + ", ".join(f"({a} {b}, {c} {b}, {c} {d}, {a} {d}, {a} {b})" for a, b, c, d in rings) + ")"


def coverage(spark, zones, outline=box(0, 0, 10, 10)):
    zones = spark.createDataFrame(zones, "zone_set string, zone_code string, geometry_wkt string")
    outline = spark.createDataFrame([("county", outline)], "county_name string, geometry_wkt string")
    return {r.zone_set: (r.county_share, r.covered_twice) for r in spatial.set_coverage(zones, outline).collect()}


def test_coverage_of_tilings_stacks_and_holes(spark):
    zones = [("tiles", f"{i}{j}", box(i * 5, j * 5, i * 5 + 5, j * 5 + 5)) for i in (0, 1) for j in (0, 1)]
    zones += [("tiles", "00", box(0, 0, 5, 5)), ("stack", "a", box(0, 0, 2, 2)), ("stack", "b", box(1, 1, 3, 3)), ("stack", "c", box(1, 1, 2, 2))]
    zones += [("hole", "a", box(0, 0, 10, 10, (2, 2, 4, 4))), ("hole", "b", box(3, 3, 5, 5)), ("outside", "a", box(20, 20, 30, 30)), ("none", "a", None)]
    zones += [("slanted", "a", "POLYGON ((0 0, 10 0, 0 10, 0 0))"), ("slanted", "b", "POLYGON ((10 10, 0 10, 10 0, 10 10))")]
    assert coverage(spark, zones) == {
        "tiles": (1.0, 0.0), "stack": (0.07, 1.0), "hole": (0.97, 3.0), "outside": (0.0, 0.0), "none": (0.0, 0.0), "slanted": (1.0, 0.0),
    }


def test_coverage_of_crossing_triangles(spark):
    rng = random.Random(3)
    zones = []
    for name in range(12):
        for code in "ab":
            (a, b), (c, d), (e, f) = ((rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(3))
            zones.append((str(name), code, f"POLYGON (({a} {b}, {c} {d}, {e} {f}, {a} {b}))"))
    shapes = spark.createDataFrame(zones, "zone_set string, zone_code string, wkt string")
    shapes = shapes.select("zone_set", "zone_code", prepare(geometry_from_wkt(shapes["wkt"])).alias("g"))
    a, b = shapes.where("zone_code = 'a'").alias("a"), shapes.where("zone_code = 'b'").alias("b")
    pairs = a.join(b, "zone_set").select("zone_set", "a.g.area", overlap_area(F.col("a.g"), F.col("b.g")).alias("both"), F.col("b.g.area").alias("other"))
    got = coverage(spark, zones)
    for r in pairs.collect():
        assert got[r.zone_set][1] == pytest.approx(r.both if r.both >= 0.01 else 0, abs=1e-6)
        assert got[r.zone_set][0] == pytest.approx((r.area + r.other - r.both) / 100, abs=1e-8)


def test_coverage_of_the_boundary_sets(spark, sf001):
    found = {r.zone_set: r for r in spatial.zone_set_coverage(spark, sf001).collect()}
    assert found["COUNCIL2021"].county_share == 1.0
    assert 0 < found["AGRESERVE"].county_share < 1
    assert 0 < found["GEOM_PARK_CODE"].county_share < 1
