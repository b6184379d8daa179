"""Planar geometry as Spark Column expressions.

A geometry is ``struct<kind, parts>`` where ``kind`` is the GeoJSON type name
and ``parts`` is ``array<array<array<struct<x, y>>>>`` (parts -> rings ->
vertices): a Point is one part with one ring of one vertex, a LineString one
part with one ring (the line), a Polygon one part with its rings, and the
multi forms one part per member. Empty geometry has no parts; NULL stays NULL.

Everything here is built from Spark's higher-order array functions, so it runs
in the JVM next to the data: parsing WKT and GeoJSON coordinates, measures,
centroids, WKT and WKB encoding, a conformal conic projection, and the
pairwise predicates and measures the zone joins need (intersection, overlap
area, length inside, distance). A "prepared" geometry carries its edge list and
bounding box so that pairwise expressions do not rebuild them.

Overlap area uses the signed-edge decomposition: with outer rings
counter-clockwise and holes clockwise, the indicator of a polygon at ``(x, y)``
is the sum over non-vertical edges above the point of ``sign(x1 - x2)``. The
area of the intersection of two polygons is therefore the sum, over pairs of
edges whose x-ranges overlap, of both signs times the integral of the lower of
the two edge lines over the shared x-range. It is exact for concave polygons,
holes and multi-polygons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PT = "struct<x:double,y:double>"
PARTS = f"array<array<array<{PT}>>>"
GEOM = f"struct<kind:string,parts:{PARTS}>"
EDGE = "struct<ax:double,ay:double,bx:double,by:double>"

POINT, LINESTRING, POLYGON = "Point", "LineString", "Polygon"
MULTIPOINT, MULTILINESTRING, MULTIPOLYGON = "MultiPoint", "MultiLineString", "MultiPolygon"
WKT_TAGS = {
    "POINT": POINT,
    "LINESTRING": LINESTRING,
    "POLYGON": POLYGON,
    "MULTIPOINT": MULTIPOINT,
    "MULTILINESTRING": MULTILINESTRING,
    "MULTIPOLYGON": MULTIPOLYGON,
}
WKB_CODES = {POINT: 1, LINESTRING: 2, POLYGON: 3, MULTIPOINT: 4, MULTILINESTRING: 5, MULTIPOLYGON: 6}

OVERLAP_TOLERANCE = 1e-9
# A few units in the last place of a double: a point computed on a slanted line is this close to it.
ROUNDING = 1e-15

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_TUPLE = rf"({_NUM})\s+({_NUM})(?:\s+{_NUM})*"


# ---------------------------------------------------------------------------
# construction


def _let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``.

    Column helpers nest, and a sub-expression used twice would otherwise be
    copied into the plan twice; binding it to a lambda variable keeps the
    expression tree linear and the work done once per row.
    """
    return F.transform(F.array(value), fn)[0]


def _xy(a: Column) -> Column:
    return F.struct(a[0].cast("double").alias("x"), a[1].cast("double").alias("y"))


def _ring(a2: Column) -> Column:
    return F.transform(F.filter(a2, lambda p: F.size(p) >= 2), _xy)


def _empty_parts() -> Column:
    return F.array().cast(PARTS)


def _clean(parts: Column) -> Column:
    rings = F.transform(parts, lambda p: F.filter(p, lambda r: F.size(r) > 0))
    return F.filter(rings, lambda p: F.size(p) > 0)


def _from_arrays(kind_: Column, c1: Column, c2: Column, c3: Column, c4: Column) -> Column:
    return _let(kind_, lambda kind: _from_arrays_bound(kind, c1, c2, c3, c4))


def _from_arrays_bound(kind: Column, c1: Column, c2: Column, c3: Column, c4: Column) -> Column:
    parts = (
        F.when(kind == POINT, F.when(F.size(c1) >= 2, F.array(F.array(F.array(_xy(c1))))).otherwise(_empty_parts()))
        .when(kind == LINESTRING, F.array(F.array(_ring(c2))))
        .when(kind == POLYGON, F.array(F.transform(c3, _ring)))
        .when(kind == MULTIPOINT, F.transform(F.filter(c2, lambda p: F.size(p) >= 2), lambda p: F.array(F.array(_xy(p)))))
        .when(kind == MULTILINESTRING, F.transform(c3, lambda l: F.array(_ring(l))))
        .when(kind == MULTIPOLYGON, F.transform(c4, lambda p: F.transform(p, _ring)))
    )
    return F.when(kind.isNull(), F.lit(None).cast(GEOM)).otherwise(
        F.struct(kind.alias("kind"), _clean(F.coalesce(parts.cast(PARTS), _empty_parts())).alias("parts"))
    )


def geometry_from_geojson(gtype: Column, coordinates: Column) -> Column:
    """GeoJSON ``type`` and ``coordinates`` (JSON text) -> geometry. A third coordinate is dropped."""
    return _let(
        F.struct(gtype.alias("t"), coordinates.alias("c")),
        lambda v: _from_arrays(
            v["t"],
            F.from_json(v["c"], "array<double>"),
            F.from_json(v["c"], "array<array<double>>"),
            F.from_json(v["c"], "array<array<array<double>>>"),
            F.from_json(v["c"], "array<array<array<array<double>>>>"),
        ),
    )


def coordinates_value(coordinates: Column) -> Column:
    """GeoJSON coordinates in a form that compares by value: their nesting and all their numbers."""
    nesting = F.regexp_replace(F.regexp_replace(coordinates, _NUM, "0"), r"\s", "")
    numbers = F.transform(F.regexp_extract_all(coordinates, F.lit(_NUM), F.lit(0)), lambda n: n.try_cast("double"))
    return F.struct(nesting.alias("nesting"), numbers.alias("numbers"))


def geometry_from_wkt(wkt: Column) -> Column:
    """WKT (2D, or with Z/M which is dropped; EMPTY forms allowed) -> geometry.

    The coordinate body is rewritten into JSON arrays (``x y`` -> ``[x,y]``,
    parentheses -> brackets) and read with ``from_json``.
    """
    t = F.trim(wkt)
    tag = F.upper(F.regexp_extract(t, r"^([A-Za-z]+)", 1))
    body = F.regexp_extract(t, r"^[A-Za-z]+\s*(?:[Zz][Mm]|[Zz]|[Mm])?\s*(.*)$", 1)
    kind = F.element_at(F.create_map(*[x for k, v in WKT_TAGS.items() for x in (F.lit(k), F.lit(v))]), tag)
    pieces = F.struct(
        kind.alias("kind"),
        (F.upper(body) == "EMPTY").alias("empty"),
        F.translate(F.regexp_replace(body, _TUPLE, "[$1,$2]"), "()", "[]").alias("js"),
    )

    def build(v):
        c2 = F.from_json(v["js"], "array<array<double>>")
        c3 = F.from_json(v["js"], "array<array<array<double>>>")
        c2_points = F.when(v["kind"] == MULTIPOINT, F.coalesce(F.flatten(c3), c2)).otherwise(c2)
        geom = _from_arrays(v["kind"], c2[0], c2_points, c3, F.from_json(v["js"], "array<array<array<array<double>>>>"))
        return F.when(wkt.isNull(), F.lit(None).cast(GEOM)).when(
            v["empty"], F.struct(v["kind"].alias("kind"), _empty_parts().alias("parts"))
        ).otherwise(geom)

    return _let(pieces, build)


# ---------------------------------------------------------------------------
# per-geometry measures


def dimension(kind: Column) -> Column:
    return (
        F.when(kind.isin(POINT, MULTIPOINT), 0)
        .when(kind.isin(LINESTRING, MULTILINESTRING), 1)
        .when(kind.isin(POLYGON, MULTIPOLYGON), 2)
    )


def _pairs(ring: Column, fn) -> Column:
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), fn)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area with the first vertex as origin; positive when counter-clockwise."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return _sum(_pairs(ring, lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))) / 2.0


def _closed(ring: Column) -> Column:
    return F.when(F.element_at(ring, 1) == F.element_at(ring, -1), ring).otherwise(F.concat(ring, F.slice(ring, 1, 1)))


def oriented_parts(geom: Column) -> Column:
    """Polygon rings closed, outer rings counter-clockwise and holes clockwise; other kinds unchanged."""
    is_poly = dimension(geom["kind"]) == 2

    def orient(r, i):
        return _let(_closed(r), lambda c: F.when((i == 0) == (ring_signed_area(c) >= 0), c).otherwise(F.reverse(c)))

    return F.when(is_poly, F.transform(geom["parts"], lambda p: F.transform(p, orient))).otherwise(geom["parts"])


def _edges(parts: Column) -> Column:
    rings = F.flatten(parts)
    return F.flatten(
        F.transform(
            rings,
            lambda r: _pairs(
                r, lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))
            ),
        )
    )


def prepare(geom: Column) -> Column:
    """Geometry plus what pairwise operations need: dimension, edges, vertices, bounding box.

    ``aedges`` are the non-vertical polygon edges with slope and orientation sign,
    for overlap areas.
    """
    return _let(geom, _prepare_bound)


def _prepare_bound(g: Column) -> Column:
    def with_parts(op):
        return _let(
            F.struct(_edges(op).alias("edges"), F.flatten(F.flatten(op)).alias("verts")),
            lambda ev: _assemble(g, op, ev["edges"], ev["verts"]),
        )

    return F.when(g.isNull(), F.lit(None)).otherwise(_let(oriented_parts(g), with_parts))


def _assemble(g: Column, parts: Column, edges: Column, verts: Column) -> Column:
    xs = F.transform(verts, lambda p: p["x"])
    ys = F.transform(verts, lambda p: p["y"])
    dim = dimension(g["kind"])
    aedges = F.when(
        dim == 2,
        F.transform(
            F.filter(edges, lambda e: e["ax"] != e["bx"]),
            lambda e: F.struct(
                e["ax"].alias("ax"),
                e["ay"].alias("ay"),
                ((e["by"] - e["ay"]) / (e["bx"] - e["ax"])).alias("m"),
                F.when(e["ax"] > e["bx"], F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
                F.least(e["ax"], e["bx"]).alias("xl"),
                F.greatest(e["ax"], e["bx"]).alias("xr"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<ax:double,ay:double,m:double,s:double,xl:double,xr:double>>"))
    return F.struct(
        g["kind"].alias("kind"),
        g["parts"].alias("parts"),
        dim.alias("dim"),
        F.when(dim == 2, _sum(F.transform(F.flatten(parts), ring_signed_area))).otherwise(F.lit(0.0)).alias("area"),
        parts.alias("oparts"),
        edges.alias("edges"),
        aedges.alias("aedges"),
        verts.alias("verts"),
        F.transform(parts, lambda p: p[0][0]).alias("reps"),
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
        (F.size(verts) == 0).alias("is_empty"),
    )


def area(g_: Column) -> Column:
    """Planar area of a prepared geometry: holes subtracted, parts summed; 0 for points and lines."""
    return _let(g_, _area)


def _area(g: Column) -> Column:
    a = g["area"]
    return F.when(g.isNull() | g["is_empty"], F.lit(None).cast("double")).when(g["dim"] == 2, a).otherwise(F.lit(0.0))


def length(g_: Column) -> Column:
    """Total length of all rings (holes included) or lines; 0 for points."""
    return _let(g_, _length)


def _length(g: Column) -> Column:
    l = _sum(F.transform(g["edges"], lambda e: F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"])))
    return F.when(g.isNull() | g["is_empty"], F.lit(None).cast("double")).when(g["dim"] == 0, F.lit(0.0)).otherwise(l)


def centroid(g_: Column) -> Column:
    """struct(x, y): area-weighted for polygons, length-weighted for lines, mean of points."""
    return _let(g_, _centroid)


def _centroid(g: Column) -> Column:
    ox, oy = g["minx"], g["miny"]

    def ring_moments(r):
        terms = _pairs(
            r,
            lambda a, b: F.struct(
                ((a["x"] - ox) * (b["y"] - oy) - (b["x"] - ox) * (a["y"] - oy)).alias("c"),
                (a["x"] - ox + b["x"] - ox).alias("sx"),
                (a["y"] - oy + b["y"] - oy).alias("sy"),
            ),
        )
        return F.aggregate(
            terms,
            F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
            lambda acc, t: F.struct(
                (acc["a"] + t["c"]).alias("a"), (acc["mx"] + t["c"] * t["sx"]).alias("mx"), (acc["my"] + t["c"] * t["sy"]).alias("my")
            ),
        )

    poly = F.aggregate(
        F.transform(F.flatten(g["oparts"]), ring_moments),
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, t: F.struct((acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")),
    )
    seg = F.aggregate(
        g["edges"],
        F.struct(F.lit(0.0).alias("l"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, e: F.struct(
            (acc["l"] + F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"])).alias("l"),
            (acc["mx"] + F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"]) * ((e["ax"] + e["bx"]) / 2.0 - ox)).alias("mx"),
            (acc["my"] + F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"]) * ((e["ay"] + e["by"]) / 2.0 - oy)).alias("my"),
        ),
    )
    n = F.size(g["verts"])
    mean = F.struct(
        (_sum(F.transform(g["verts"], lambda p: p["x"] - ox)) / n + ox).alias("x"),
        (_sum(F.transform(g["verts"], lambda p: p["y"] - oy)) / n + oy).alias("y"),
    )

    def pick(m):
        pm, sm = m["poly"], m["seg"]
        by_area = F.struct((pm["mx"] / (3.0 * pm["a"]) + ox).alias("x"), (pm["my"] / (3.0 * pm["a"]) + oy).alias("y"))
        by_len = F.struct((sm["mx"] / sm["l"] + ox).alias("x"), (sm["my"] / sm["l"] + oy).alias("y"))
        return (
            F.when(g.isNull() | g["is_empty"], F.lit(None).cast(PT))
            .when((g["dim"] == 2) & (pm["a"] != 0), by_area)
            .when((g["dim"] >= 1) & (sm["l"] > 0), by_len)
            .otherwise(mean)
        )

    return _let(F.struct(poly.alias("poly"), seg.alias("seg")), pick)


# ---------------------------------------------------------------------------
# encodings


def _coord_txt(p: Column) -> Column:
    return F.concat_ws(" ", p["x"].cast("string"), p["y"].cast("string"))


def _ring_txt(r: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(r, _coord_txt), ", "), F.lit(")"))


def _poly_txt(p: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(p, _ring_txt), ", "), F.lit(")"))


def to_wkt(geom_: Column) -> Column:
    """Standard 2D WKT; EMPTY forms for empty geometry, NULL for NULL."""
    return _let(geom_, _to_wkt)


def _to_wkt(geom: Column) -> Column:
    k, parts = geom["kind"], geom["parts"]
    tag = F.upper(k)
    body = (
        F.when(k == POINT, F.concat(F.lit("("), _coord_txt(parts[0][0][0]), F.lit(")")))
        .when(k == LINESTRING, _ring_txt(parts[0][0]))
        .when(k == POLYGON, _poly_txt(parts[0]))
        .when(k == MULTIPOINT, F.concat(F.lit("("), F.array_join(F.transform(parts, lambda p: F.concat(F.lit("("), _coord_txt(p[0][0]), F.lit(")"))), ", "), F.lit(")")))
        .when(k == MULTILINESTRING, F.concat(F.lit("("), F.array_join(F.transform(parts, lambda p: _ring_txt(p[0])), ", "), F.lit(")")))
        .when(k == MULTIPOLYGON, F.concat(F.lit("("), F.array_join(F.transform(parts, _poly_txt), ", "), F.lit(")")))
    )
    return F.when(geom.isNull(), F.lit(None).cast("string")).when(
        F.size(parts) == 0, F.concat(tag, F.lit(" EMPTY"))
    ).otherwise(F.concat(tag, F.lit(" "), body))


def _le_bytes_hex(h: Column, nbytes: int) -> Column:
    return F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(nbytes))])


def _u32(n: Column) -> Column:
    return _let(F.lpad(F.hex(n.cast("bigint")), 8, "0"), lambda h: _le_bytes_hex(h, 4))


def _f64(x: Column) -> Column:
    """IEEE-754 little-endian hex of a double, from its exponent and mantissa."""

    def from_abs(a):
        def from_e0(e0):
            q0 = a / F.pow(F.lit(2.0), e0)
            return _let(e0 + F.when(q0 >= 2.0, 1).when(q0 < 1.0, -1).otherwise(0), from_e)

        def from_e(e):
            mant = ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(float(2**52))).cast("bigint")
            bits = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(mant)
            bits = F.when(x < 0, bits.bitwiseOR(F.shiftleft(F.lit(1).cast("bigint"), 63))).otherwise(bits)
            return _let(F.lpad(F.hex(bits), 16, "0"), lambda h: _le_bytes_hex(h, 8))

        return _let(F.floor(F.log2(a)).cast("int"), from_e0)

    return (
        F.when(F.isnan(x), F.lit("000000000000F87F"))
        .when(x == 0, F.lit("0000000000000000"))
        .otherwise(_let(F.abs(x), from_abs))
    )


def _pt_hex(p: Column) -> Column:
    return F.concat(_f64(p["x"]), _f64(p["y"]))


def _pts_hex(r: Column) -> Column:
    return F.concat(_u32(F.size(r)), F.array_join(F.transform(r, _pt_hex), ""))


def _head(code: int) -> Column:
    return F.lit("01" + f"{code:08X}"[6:8] + f"{code:08X}"[4:6] + f"{code:08X}"[2:4] + f"{code:08X}"[0:2])


def _poly_hex(p: Column) -> Column:
    return F.concat(_u32(F.size(p)), F.array_join(F.transform(p, _pts_hex), ""))


def to_wkb(geom_: Column) -> Column:
    """Standard little-endian WKB; an empty point has NaN coordinates, other empties zero counts."""
    return _let(geom_, _to_wkb)


def _to_wkb(geom: Column) -> Column:
    k, parts = geom["kind"], geom["parts"]
    n = F.size(parts)
    nan_pt = F.lit("000000000000F87F000000000000F87F")
    hx = (
        F.when(k == POINT, F.concat(_head(1), F.when(n == 0, nan_pt).otherwise(_pt_hex(parts[0][0][0]))))
        .when(k == LINESTRING, F.concat(_head(2), F.when(n == 0, _u32(F.lit(0))).otherwise(_pts_hex(parts[0][0]))))
        .when(k == POLYGON, F.concat(_head(3), F.when(n == 0, _u32(F.lit(0))).otherwise(_poly_hex(parts[0]))))
        .when(k == MULTIPOINT, F.concat(_head(4), _u32(n), F.array_join(F.transform(parts, lambda p: F.concat(_head(1), _pt_hex(p[0][0]))), "")))
        .when(k == MULTILINESTRING, F.concat(_head(5), _u32(n), F.array_join(F.transform(parts, lambda p: F.concat(_head(2), _pts_hex(p[0]))), "")))
        .when(k == MULTIPOLYGON, F.concat(_head(6), _u32(n), F.array_join(F.transform(parts, lambda p: F.concat(_head(3), _poly_hex(p))), "")))
    )
    return F.when(geom.isNull(), F.lit(None).cast("binary")).otherwise(F.unhex(hx))


# ---------------------------------------------------------------------------
# projection: Lambert conformal conic, two standard parallels (Snyder 1987, ch. 15)


class ConformalConic:
    """Ellipsoidal Lambert conformal conic projection with two standard parallels.

    The default parameters describe a state-plane style grid in metres on the
    GRS 1980 ellipsoid; any other grid is a matter of parameters.
    """

    def __init__(self, lat1=39.45, lat2=38.3, lat0=37.66666666666666, lon0=-77.0, x0=400000.0, y0=0.0,
                 a=6378137.0, inv_f=298.257222101):
        self.a = a
        f = 1.0 / inv_f
        self.e = math.sqrt(2 * f - f * f)
        self.lon0 = math.radians(lon0)
        self.x0, self.y0 = x0, y0
        p1, p2, p0 = math.radians(lat1), math.radians(lat2), math.radians(lat0)
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = a * self.F * t0 ** self.n

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def forward(self, lon: Column, lat: Column) -> Column:
        """Longitude/latitude in degrees -> struct(x, y) on the grid."""
        return _let(F.struct(lon.alias("lon"), lat.alias("lat")), lambda v: self._forward(v["lon"], v["lat"]))

    def _forward(self, lon: Column, lat: Column) -> Column:
        def from_phi(phi):
            es = F.lit(self.e) * F.sin(phi)
            t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(self.e / 2))
            return _let(
                F.struct(
                    (F.lit(self.a * self.F) * F.pow(t, F.lit(self.n))).alias("rho"),
                    (F.lit(self.n) * (F.radians(lon) - F.lit(self.lon0))).alias("theta"),
                ),
                lambda v: F.struct(
                    (F.lit(self.x0) + v["rho"] * F.sin(v["theta"])).alias("x"),
                    (F.lit(self.y0 + self.rho0) - v["rho"] * F.cos(v["theta"])).alias("y"),
                ),
            )

        return _let(F.radians(lat), from_phi)

    def inverse(self, x: Column, y: Column, iterations: int = 6) -> Column:
        """Grid x, y -> struct(longitude, latitude) in degrees (fixed-point iteration for latitude)."""
        return _let(F.struct(x.alias("x"), y.alias("y")), lambda p: self._inverse(p["x"], p["y"], iterations))

    def _inverse(self, x: Column, y: Column, iterations: int) -> Column:
        sign = 1.0 if self.n > 0 else -1.0
        dx = x - F.lit(self.x0)
        dy = F.lit(self.rho0) - (y - F.lit(self.y0))
        polar = F.struct(
            (F.lit(sign) * F.hypot(dx, dy)).alias("rho"),
            F.atan2(F.lit(sign) * dx, F.lit(sign) * dy).alias("theta"),
        )

        def solve(v):
            lon = F.degrees(v["theta"] / F.lit(self.n) + F.lit(self.lon0))

            def step(t, phi, k):
                if k == 0:
                    return F.struct(lon.alias("longitude"), F.degrees(phi).alias("latitude"))
                es = F.lit(self.e) * F.sin(phi)
                nxt = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(self.e / 2)))
                return _let(nxt, lambda p: step(t, p, k - 1))

            def with_t(t):
                return _let(F.lit(math.pi / 2) - 2 * F.atan(t), lambda phi: step(t, phi, iterations))

            return _let(F.pow(v["rho"] / F.lit(self.a * self.F), F.lit(1.0 / self.n)), with_t)

        return _let(polar, solve)


def map_points(geom: Column, fn) -> Column:
    """Apply ``fn(x, y) -> struct(x, y)`` to every vertex of a geometry."""
    return F.when(geom.isNull(), F.lit(None)).otherwise(
        F.struct(
            geom["kind"].alias("kind"),
            F.transform(geom["parts"], lambda p: F.transform(p, lambda r: F.transform(r, lambda v: fn(v["x"], v["y"])))).alias("parts"),
        )
    )


# ---------------------------------------------------------------------------
# pairwise: ``f`` is any prepared geometry, ``z`` a prepared polygon


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    """Whether a point lies on a segment, up to the rounding of its coordinates."""
    rounding = (F.abs(px) + F.abs(py)) * (F.abs(e["bx"] - e["ax"]) + F.abs(e["by"] - e["ay"])) * ROUNDING
    return (
        (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"]))
        & (py <= F.greatest(e["ay"], e["by"]))
        & (F.abs(_orient(e["ax"], e["ay"], e["bx"], e["by"], px, py)) <= rounding)
    )


def _segments_meet(e: Column, g: Column) -> Column:
    """Closed segments share at least one point (touching and collinear overlap included)."""
    o1 = F.signum(_orient(e["ax"], e["ay"], e["bx"], e["by"], g["ax"], g["ay"]))
    o2 = F.signum(_orient(e["ax"], e["ay"], e["bx"], e["by"], g["bx"], g["by"]))
    o3 = F.signum(_orient(g["ax"], g["ay"], g["bx"], g["by"], e["ax"], e["ay"]))
    o4 = F.signum(_orient(g["ax"], g["ay"], g["bx"], g["by"], e["bx"], e["by"]))
    boxes = (
        (F.greatest(F.least(e["ax"], e["bx"]), F.least(g["ax"], g["bx"])) <= F.least(F.greatest(e["ax"], e["bx"]), F.greatest(g["ax"], g["bx"])))
        & (F.greatest(F.least(e["ay"], e["by"]), F.least(g["ay"], g["by"])) <= F.least(F.greatest(e["ay"], e["by"]), F.greatest(g["ay"], g["by"])))
    )
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    return F.when(collinear, boxes).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))


def point_in_polygon(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd crossing test, with points on the boundary counted as inside."""
    crossings = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e["ay"] > py) != (e["by"] > py))
            & (px < (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]),
            1,
        ).otherwise(0),
    )
    return F.exists(edges, lambda e: _on_segment(px, py, e)) | (crossings % 2 == 1)


def bboxes_meet(f: Column, z: Column) -> Column:
    return (f["minx"] <= z["maxx"]) & (z["minx"] <= f["maxx"]) & (f["miny"] <= z["maxy"]) & (z["miny"] <= f["maxy"])


def intersects(f: Column, z: Column) -> Column:
    """Whether a prepared geometry and a prepared polygon share a point (boundary included)."""
    rep_in = F.exists(f["reps"], lambda p: point_in_polygon(p["x"], p["y"], z["edges"]))
    cross = F.exists(f["edges"], lambda a: F.exists(z["edges"], lambda b: _segments_meet(a, b)))
    z_in = (f["dim"] == 2) & F.exists(z["reps"], lambda q: point_in_polygon(q["x"], q["y"], f["edges"]))
    return F.when(f.isNull() | z.isNull() | f["is_empty"] | z["is_empty"], F.lit(False)).otherwise(
        bboxes_meet(f, z) & (rep_in | cross | z_in)
    )


def _lower_integral(a: Column, b: Column) -> Column:
    """Integral of min(line a, line b) over their shared x-range, measured from a's start height."""
    lo = F.greatest(a["xl"], b["xl"])
    hi = F.least(a["xr"], b["xr"])
    ya_lo = (lo - a["ax"]) * a["m"]
    ya_hi = (hi - a["ax"]) * a["m"]
    yb_lo = b["ay"] - a["ay"] + (lo - b["ax"]) * b["m"]
    yb_hi = b["ay"] - a["ay"] + (hi - b["ax"]) * b["m"]
    d_lo = ya_lo - yb_lo
    d_hi = ya_hi - yb_hi
    xc = lo + (hi - lo) * d_lo / (d_lo - d_hi)
    yc = (xc - a["ax"]) * a["m"]
    split = (xc - lo) * (F.least(ya_lo, yb_lo) + yc) / 2.0 + (hi - xc) * (yc + F.least(ya_hi, yb_hi)) / 2.0
    whole = (hi - lo) * (F.least(ya_lo, yb_lo) + F.least(ya_hi, yb_hi)) / 2.0
    return F.when(hi <= lo, F.lit(0.0)).when(d_lo * d_hi < 0, split).otherwise(whole)


def overlap_area(f: Column, z: Column) -> Column:
    """Area of the intersection of two prepared polygons; 0 when either is not a polygon."""
    total = F.aggregate(
        f["aedges"],
        F.lit(0.0),
        lambda acc, a: acc
        + F.aggregate(
            F.filter(z["aedges"], lambda b: (b["xl"] < a["xr"]) & (b["xr"] > a["xl"])),
            F.lit(0.0),
            lambda acc2, b: acc2 + a["s"] * b["s"] * _lower_integral(a, b),
        ),
    )
    # Edges shared by both polygons leave a rounding residue of order 1e-16 of
    # the coordinate products; anything below 1e-9 of the smaller area is zero.
    tol = F.lit(OVERLAP_TOLERANCE) * F.least(F.abs(f["area"]), F.abs(z["area"]))
    return F.when(
        (f["dim"] == 2) & (z["dim"] == 2),
        _let(total, lambda t: F.when(t > tol, _whole_if_equal(t, F.abs(f["area"]))).otherwise(F.lit(0.0))),
    ).otherwise(F.lit(0.0))


def _whole_if_equal(part: Column, whole: Column) -> Column:
    """``whole`` where ``part`` differs from it by rounding only, so that zones around a feature tie exactly."""
    return F.when(F.abs(part - whole) <= F.lit(OVERLAP_TOLERANCE) * whole, whole).otherwise(part)


def _segment_inside_length(a: Column, zedges: Column) -> Column:
    dx = a["bx"] - a["ax"]
    dy = a["by"] - a["ay"]
    seg_len = F.hypot(dx, dy)
    len2 = dx * dx + dy * dy

    def crossing(b):
        ex = b["bx"] - b["ax"]
        ey = b["by"] - b["ay"]
        den = dx * ey - dy * ex
        qx = b["ax"] - a["ax"]
        qy = b["ay"] - a["ay"]
        t = (qx * ey - qy * ex) / den
        u = (qx * dy - qy * dx) / den
        return F.when((den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1), t).otherwise(F.lit(-1.0))

    def vertex_on(b):
        return F.when(_on_segment(b["ax"], b["ay"], a), ((b["ax"] - a["ax"]) * dx + (b["ay"] - a["ay"]) * dy) / len2).otherwise(F.lit(-1.0))

    ts = F.array_sort(
        F.array_distinct(
            F.concat(
                F.array(F.lit(0.0), F.lit(1.0)),
                F.filter(F.concat(F.transform(zedges, crossing), F.transform(zedges, vertex_on)), lambda t: (t >= 0) & (t <= 1)),
            )
        )
    )
    def pieces(cuts):
        return _pairs(
            cuts,
            lambda t1, t2: F.when(
                (t2 > t1) & point_in_polygon(a["ax"] + dx * (t1 + t2) / 2.0, a["ay"] + dy * (t1 + t2) / 2.0, zedges),
                (t2 - t1) * seg_len,
            ).otherwise(F.lit(0.0)),
        )

    return F.when(len2 > 0, _let(ts, lambda cuts: _sum(pieces(cuts)))).otherwise(F.lit(0.0))


def length_inside(f: Column, z: Column) -> Column:
    """Length of a prepared line lying inside a prepared polygon (boundary included)."""
    inside = _sum(F.transform(f["edges"], lambda a: _segment_inside_length(a, z["edges"])))
    whole = _sum(F.transform(f["edges"], lambda a: F.hypot(a["bx"] - a["ax"], a["by"] - a["ay"])))
    return F.when(f["dim"] == 1, _let(inside, lambda part: _whole_if_equal(part, whole))).otherwise(F.lit(0.0))


def _point_segment_distance(px: Column, py: Column, e: Column) -> Column:
    vx = e["bx"] - e["ax"]
    vy = e["by"] - e["ay"]
    l2 = vx * vx + vy * vy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - e["ax"]) * vx + (py - e["ay"]) * vy) / l2))).otherwise(F.lit(0.0))
    return F.hypot(px - (e["ax"] + t * vx), py - (e["ay"] + t * vy))


def _nearest_to_edges(points: Column, edges: Column) -> Column:
    return F.array_min(F.transform(points, lambda p: F.array_min(F.transform(edges, lambda e: _point_segment_distance(p["x"], p["y"], e)))))


def distance(f: Column, z: Column) -> Column:
    """Planar distance between a prepared geometry and a prepared polygon; 0 when they intersect."""
    apart = F.least(
        _nearest_to_edges(f["verts"], z["edges"]),
        F.when(F.size(f["edges"]) > 0, _nearest_to_edges(z["verts"], f["edges"])),
    )
    return F.when(f.isNull() | z.isNull() | f["is_empty"] | z["is_empty"], F.lit(None).cast("double")).when(
        intersects(f, z), F.lit(0.0)
    ).otherwise(apart)


def bbox_distance(f: Column, z: Column) -> Column:
    """Distance between bounding boxes: a lower bound of the geometry distance."""
    gx = F.greatest(F.lit(0.0), f["minx"] - z["maxx"], z["minx"] - f["maxx"])
    gy = F.greatest(F.lit(0.0), f["miny"] - z["maxy"], z["miny"] - f["maxy"])
    return F.hypot(gx, gy)


def edge_distance(e: Column, g: Column) -> Column:
    """Distance between two edges; 0 when they meet. A point is an edge with equal ends."""
    ends = [_point_segment_distance(a[x], a[y], b) for a, b in ((e, g), (g, e)) for x, y in (("ax", "ay"), ("bx", "by"))]
    return F.when(_segments_meet(e, g), F.lit(0.0)).otherwise(F.least(*ends))
