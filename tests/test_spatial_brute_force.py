"""Spatial jobs on the real tables against a plain-Python computation of the same answers."""

import json
import math
import re

import pytest

from layerlake.plans import spatial


def _rings(wkt):
    return [[tuple(map(float, p.split()[:2])) for p in r.split(",")] for r in re.findall(r"\(([^()]+)\)", wkt)]


def _on_segment(x, y, a, b):
    (ax, ay), (bx, by) = a, b
    cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    return cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)


def _inside(x, y, rings):
    crossings = 0
    for r in rings:
        for a, b in zip(r, r[1:]):
            if _on_segment(x, y, a, b):
                return True
            (ax, ay), (bx, by) = a, b
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                crossings += 1
    return crossings % 2 == 1


def _current_raw(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/raw_features.parquet").collect()
    newest = {}
    for r in raw:
        fetch = r.source_file.split("/")[2]
        newest[r.layer_name] = max(newest.get(r.layer_name, ""), fetch)
    best = {}
    for r in raw:
        if r.source_file.split("/")[2] != newest[r.layer_name]:
            continue
        f = json.loads(r.feature)
        k = (r.layer_name, f["id"])
        if k not in best or (r.source_file, r.feature) > best[k][0]:
            best[k] = ((r.source_file, r.feature), f)
    return {k: v[1] for k, v in best.items()}


def test_point_overlay_matches_python(spark, sf001):
    zones = {}
    for z in spark.read.parquet(f"{sf001}/zone_shapes.parquet").where("geometry_wkt IS NOT NULL").collect():
        zones.setdefault(z.zone_set, set()).add((z.zone_code, z.geometry_wkt))
    feats = _current_raw(spark, sf001)
    expected = {}
    for (layer, fid), f in feats.items():
        g = f.get("geometry")
        if not g or g["type"] != "Point" or len(g["coordinates"]) < 2:
            continue
        x, y = g["coordinates"][:2]
        for zset, shapes in zones.items():
            codes = sorted({code for code, wkt in shapes if _inside(x, y, _rings(wkt))})
            expected[(layer, fid, zset)] = ",".join(codes) if codes else None
    got = {
        (r.layer_name, r.feature_id, r.zone_set): r.codes
        for r in spatial.zone_overlay(spark, sf001).collect()
        if (r.layer_name, r.feature_id, r.zone_set) in expected
    }
    assert len(expected) > 100
    assert got == expected


def _area_length(g):
    def ring_area(r):
        x0, y0 = r[0][0], r[0][1]
        return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(r, r[1:])) / 2.0

    def ring_len(r):
        return sum(math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(r, r[1:]))

    t, c = g["type"], g["coordinates"]
    if t == "Polygon":
        polys = [c]
    elif t == "MultiPolygon":
        polys = c
    elif t == "LineString":
        return 0.0, ring_len(c)
    elif t == "MultiLineString":
        return 0.0, sum(ring_len(l) for l in c)
    else:
        return 0.0, 0.0
    area = sum(abs(ring_area(p[0])) - sum(abs(ring_area(h)) for h in p[1:]) for p in polys if p)
    return area, sum(ring_len(r) for p in polys for r in p)


def test_measures_match_python(spark, sf001):
    feats = _current_raw(spark, sf001)
    got = {(r.layer_name, r.feature_id): (r.area, r.length) for r in spatial.measure_geometry(spark, sf001).collect()}
    checked = 0
    for k, f in feats.items():
        g = f.get("geometry")
        if not g or not g.get("coordinates"):
            continue
        area, length = _area_length(g)
        assert got[k][0] == pytest.approx(area, rel=1e-9, abs=1e-6)
        assert got[k][1] == pytest.approx(length, rel=1e-9, abs=1e-6)
        checked += 1
    assert checked > 20


def _point_segment(x, y, a, b):
    (ax, ay), (bx, by) = a, b
    vx, vy = bx - ax, by - ay
    l2 = vx * vx + vy * vy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - ax) * vx + (y - ay) * vy) / l2))
    return math.hypot(x - (ax + t * vx), y - (ay + t * vy))


def test_nearest_park_points_match_exhaustive_search(spark, sf001):
    parks = {}
    for z in spark.read.parquet(f"{sf001}/zone_shapes.parquet").where("zone_set = 'GEOM_PARK_CODE' AND geometry_wkt IS NOT NULL").collect():
        parks.setdefault(z.zone_code, set()).add(z.geometry_wkt)
    got = {(r.layer_name, r.feature_id): (r.park_code, r.distance) for r in spatial.nearest_park(spark, sf001).collect()}
    checked = 0
    for (layer, fid), f in _current_raw(spark, sf001).items():
        g = f.get("geometry")
        if not g or g["type"] != "Point" or len(g["coordinates"]) < 2:
            continue
        x, y = g["coordinates"][:2]
        best = {}
        for code, shapes in parks.items():
            for wkt in shapes:
                rings = _rings(wkt)
                d = 0.0 if _inside(x, y, rings) else min(_point_segment(x, y, a, b) for r in rings for a, b in zip(r, r[1:]))
                best[code] = min(best.get(code, math.inf), d)
        dmin = min(best.values())
        code = min(c for c, d in best.items() if d == dmin)
        assert got[(layer, fid)][0] == code
        assert got[(layer, fid)][1] == pytest.approx(dmin, abs=1e-9)
        checked += 1
    assert checked > 20


def test_crosswalk_shares_sum_to_one(spark, sf001):
    rows = spatial.tract_crosswalk(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.tract_2010] = totals.get(r.tract_2010, 0.0) + r.share_of_2010
    assert len(totals) > 50
    assert all(abs(v - 1.0) < 1e-9 for v in totals.values())
