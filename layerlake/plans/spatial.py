"""Spatial jobs: geometry measures and encodings, zone lookups, nearest park, boundary checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators import spatial as SP
from ..operators.clusters import cluster_shapes
from ..operators.coverage import covered_areas
from ..operators.layout import read_window, write_by_location
from ..operators.snapshots import current_snapshot, latest_batch, latest_per_key
from ..session import fresh_folder
from ..sources import raw as W
from ..spec import PARK_SET, ZONE_SETS, spatial_tail_columns
from .tables import read_table, table_path

PROJECTION = G.ConformalConic()
#: Smaller areas covered twice, in square metres, are rounding along shared borders.
SMALLEST_OVERLAP = 0.01
#: Amenities at most this far apart, in metres, belong to one site.
SITE_GAP = 50.0
#: The map window read by ``features_in_window``: left, bottom, right, top.
MAP_WINDOW = (635_000.0, 255_000.0, 645_000.0, 265_000.0)


def _zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_shapes")


def _zones(spark: SparkSession, data_dir: str, sets: list[str] | None = None) -> DataFrame:
    return SP.prepare_zones(_zone_shapes(spark, data_dir), sets)


def zone_set_names(spark: SparkSession, data_dir: str) -> list[str]:
    """The boundary sets present (a handful of names, fetched once)."""
    return sorted(r[0] for r in _zone_shapes(spark, data_dir).select("zone_set").distinct().collect())


def raw_current_geometries(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Current landed Features with their geometry (``geom``), keyed by layer and Feature id."""
    raw = W.read_raw(spark, table_path(data_dir, "raw_features"))
    if layer is not None:
        raw = raw.where(F.col("layer_name") == layer)
    cur = W.current_features(raw)
    return cur.select(
        "layer_name", "feature_id", "geometry_type", G.geometry_from_geojson(F.col("geometry_type"), F.col("coordinates")).alias("geom")
    )


def _raw_features(spark, data_dir, layer=None) -> DataFrame:
    """Current landed Features with prepared geometry, materialized once for the joins that reuse them."""
    geoms = raw_current_geometries(spark, data_dir, layer)
    return SP.materialize(SP.prepare_features(geoms, F.col("geom"), ["layer_name", "feature_id"]))


def bronze_current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    bronze = read_table(spark, data_dir, "bronze_amenity")
    if columns is not None:
        bronze = bronze.select(*dict.fromkeys(list(columns) + ["OBJECTID", "GlobalID", "INGEST_FILE", "INGEST_TS"]))
    return current_snapshot(bronze)


def _bronze_features(spark, data_dir, keep=None) -> DataFrame:
    cur = bronze_current(spark, data_dir, ["GEOMWKT"] + list(keep or []))
    return SP.materialize(SP.prepare_features(cur, G.geometry_from_wkt(F.col("GEOMWKT")), ["OBJECTID"], keep))


def _unpack_raw(df: DataFrame) -> DataFrame:
    return df.select(F.col("fid.layer_name").alias("layer_name"), F.col("fid.feature_id").alias("feature_id"), *[c for c in df.columns if c != "fid"])


# ---------------------------------------------------------------------------
# per-feature geometry


def encode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """WKT, WKB and type name of every current landed Feature."""
    g = raw_current_geometries(spark, data_dir)
    return g.select(
        "layer_name",
        "feature_id",
        F.col("geom.kind").alias("geomtype"),
        G.to_wkt(F.col("geom")).alias("geomwkt"),
        G.to_wkb(F.col("geom")).alias("geomwkb"),
    )


def measure_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area and length of every current landed Feature."""
    g = raw_current_geometries(spark, data_dir).select("layer_name", "feature_id", G.prepare(F.col("geom")).alias("p"))
    return g.select("layer_name", "feature_id", G.area(F.col("p")).alias("area"), G.length(F.col("p")).alias("length"))


def locate_geometry(spark: SparkSession, data_dir: str, projection: G.ConformalConic = PROJECTION) -> DataFrame:
    """Centroid of every current landed Feature, on the grid and in longitude/latitude."""
    g = raw_current_geometries(spark, data_dir).select("layer_name", "feature_id", G.centroid(G.prepare(F.col("geom"))).alias("c"))
    g = g.select("*", F.when(F.col("c").isNotNull(), projection.inverse(F.col("c.x"), F.col("c.y"))).alias("ll"))
    return g.select(
        "layer_name",
        "feature_id",
        F.col("c.x").alias("x"),
        F.col("c.y").alias("y"),
        F.col("ll.longitude").alias("longitude"),
        F.col("ll.latitude").alias("latitude"),
    )


def project_geometry(spark: SparkSession, data_dir: str, projection: G.ConformalConic = PROJECTION) -> DataFrame:
    """Every current landed Feature converted to longitude/latitude, with the round-trip error.

    ``lonlat_wkt`` is the geometry in degrees; ``roundtrip_m`` is the largest
    distance between a vertex and the vertex projected to degrees and back.
    """
    g = raw_current_geometries(spark, data_dir)
    ll = G.map_points(F.col("geom"), lambda x, y: projection.inverse(x, y).alias("ll")).alias("ll")
    geo = g.select("layer_name", "feature_id", "geom", ll.alias("ll"))
    lonlat = F.struct(
        F.col("ll.kind").alias("kind"),
        F.transform(F.col("ll.parts"), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(v["longitude"].alias("x"), v["latitude"].alias("y")))))
        .alias("parts"),
    )
    back = F.flatten(F.flatten(F.transform(F.col("ll.parts"), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: projection.forward(v["longitude"], v["latitude"]))))))
    orig = F.flatten(F.flatten(F.col("geom.parts")))
    err = F.array_max(F.zip_with(orig, back, lambda a, b: F.hypot(a["x"] - b["x"], a["y"] - b["y"])))
    return geo.select(
        "layer_name",
        "feature_id",
        F.col("geom.kind").alias("geomtype"),
        F.when(F.col("geom").isNotNull(), G.to_wkt(lonlat)).alias("lonlat_wkt"),
        err.alias("roundtrip_m"),
    )


# ---------------------------------------------------------------------------
# zone lookups of landed Features


def zone_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current Feature with geometry and per boundary set: the codes of zones it touches."""
    feats = _raw_features(spark, data_dir)
    sets = zone_set_names(spark, data_dir)
    codes = SP.codes_per_set(SP.matches(feats, _zones(spark, data_dir), measure=False))
    grid = feats.select("fid", F.explode(F.array(*[F.lit(s) for s in sets])).alias("zone_set"))
    return _unpack_raw(grid.join(codes, ["fid", "zone_set"], "left").select("fid", "zone_set", "codes"))


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap area of each current Feature with every zone it intersects."""
    feats = _raw_features(spark, data_dir)
    pairs = SP.matches(feats, _zones(spark, data_dir), measure=False).withColumn(
        "overlap_area", G.overlap_area(F.col("g"), F.col("zg"))
    )
    per = pairs.groupBy("fid", "zone_set", "zone_code").agg(F.sum("overlap_area").alias("overlap_area"))
    return _unpack_raw(per)


def zone_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current Feature and set: the zone holding most of it (area, or length for lines)."""
    feats = _raw_features(spark, data_dir)
    sets = zone_set_names(spark, data_dir)
    dom = SP.dominant_per_set(SP.measure_per_zone(SP.matches(feats, _zones(spark, data_dir))))
    grid = feats.select("fid", F.explode(F.array(*[F.lit(s) for s in sets])).alias("zone_set"))
    return _unpack_raw(grid.join(dom, ["fid", "zone_set"], "left").select("fid", "zone_set", "dominant"))


def nearest_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest park outline to every current Feature, the distance, and the tied parks' overlap areas."""
    feats = _raw_features(spark, data_dir)
    near = SP.nearest_zone(spark, feats, _zones(spark, data_dir, [PARK_SET]))
    near = feats.select("fid").join(near, "fid", "left")  # without any park the rest is NULL
    return _unpack_raw(near.select("fid", F.col("nearest").alias("park_code"), "distance", "nearest_areas"))


def zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone that has a geometry, an empty one included."""
    return _zone_shapes(spark, data_dir).where("geometry_wkt IS NOT NULL").select("zone_set", "zone_code").distinct()


def _zone_counts(pairs: DataFrame, zones: DataFrame, label: str) -> DataFrame:
    counts = pairs.groupBy("zone_set", "zone_code").agg(F.count_distinct("fid").alias(label))
    return zones.join(counts, ["zone_set", "zone_code"], "left").select(
        "zone_set", "zone_code", F.coalesce(F.col(label), F.lit(0)).cast("bigint").alias(label)
    )


def amenities_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current amenities per zone of every boundary set, empty zones included."""
    pairs = SP.matches(_bronze_features(spark, data_dir), _zones(spark, data_dir), measure=False)
    return _zone_counts(pairs, zone_codes(spark, data_dir), "amenities")


def features_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landed Features of each layer per zone of every boundary set, empty zones included."""
    zones = _zones(spark, data_dir)
    feats = _raw_features(spark, data_dir)
    pairs = SP.matches(feats, zones, measure=False)
    counts = pairs.groupBy(F.col("fid.layer_name").alias("layer_name"), "zone_set", "zone_code").agg(
        F.count_distinct("fid").alias("features")
    )
    layers = [r[0] for r in feats.select("fid.layer_name").distinct().collect()]
    grid = zone_codes(spark, data_dir).select(
        F.explode(F.array(*[F.lit(x) for x in sorted(layers)] or [F.lit(None).cast("string")])).alias("layer_name"), "zone_set", "zone_code"
    ).where(F.col("layer_name").isNotNull())
    return grid.join(counts, ["layer_name", "zone_set", "zone_code"], "left").select(
        "layer_name", "zone_set", "zone_code", F.coalesce(F.col("features"), F.lit(0)).cast("bigint").alias("features")
    )


def park_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current amenities whose recorded park code is not among the parks their geometry falls in."""
    feats = _bronze_features(spark, data_dir, keep=["PARK_CODE"])
    pairs = SP.matches(feats, _zones(spark, data_dir, [PARK_SET]), measure=False)
    codes = pairs.groupBy("fid").agg(F.array_sort(F.collect_set("zone_code")).alias("parks"))
    j = feats.select("fid", "PARK_CODE").join(codes, "fid", "left")
    code = F.upper(F.trim(F.col("PARK_CODE")))
    return j.where(code.isNull() | ~F.coalesce(F.array_contains(F.col("parks"), code), F.lit(False))).select(
        F.col("fid.OBJECTID").alias("objectid"),
        F.col("PARK_CODE").alias("park_code"),
        F.when(F.size(F.col("parks")) > 0, F.array_join(F.col("parks"), ",")).alias("containing"),
    )


def trail_length_by_park(spark: SparkSession, data_dir: str, layer: str = "TrailSegments") -> DataFrame:
    """Length of current trail segments inside each park outline."""
    feats = _raw_features(spark, data_dir, layer)
    per = SP.measure_per_zone(SP.matches(feats, _zones(spark, data_dir, [PARK_SET])))
    return (
        per.where(F.col("measure") > 0)
        .groupBy(F.col("zone_code").alias("park_code"))
        .agg(F.sum("measure").alias("trail_length"), F.count_distinct("fid").alias("trails"))
    )


def meadow_area_by_council(spark: SparkSession, data_dir: str, layer: str = "MeadowPatches", zone_set: str = "COUNCIL2021") -> DataFrame:
    """Meadow habitat area within each council district, districts without meadow included."""
    zones = _zones(spark, data_dir, [zone_set])
    per = SP.measure_per_zone(SP.matches(_raw_features(spark, data_dir, layer), zones))
    agg = per.where(F.col("measure") > 0).groupBy("zone_code").agg(
        F.sum("measure").alias("meadow_area"), F.count_distinct("fid").alias("patches")
    )
    districts = _zone_shapes(spark, data_dir).where(F.col("zone_set") == zone_set).select("zone_code").distinct()
    return districts.join(agg, "zone_code", "left").select(
        F.col("zone_code").alias("council"),
        F.coalesce(F.col("meadow_area"), F.lit(0.0)).alias("meadow_area"),
        F.coalesce(F.col("patches"), F.lit(0)).cast("bigint").alias("patches"),
    )


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bronze zone lookups that differ from the boundary sets, per amenity and set."""
    sets = [*ZONE_SETS, PARK_SET]
    feats = _bronze_features(spark, data_dir, keep=sets)
    codes = SP.codes_per_set(SP.matches(feats, _zones(spark, data_dir), measure=False))
    delivered = feats.select(
        "fid",
        F.explode(F.array(*[F.struct(F.lit(s).alias("zone_set"), F.col(s).alias("delivered")) for s in sets])).alias("d"),
    ).select("fid", "d.zone_set", "d.delivered")
    j = delivered.join(codes, ["fid", "zone_set"], "left")
    return j.where(~F.col("delivered").eqNullSafe(F.col("codes"))).select(
        F.col("fid.OBJECTID").alias("objectid"), "zone_set", "delivered", F.col("codes").alias("expected")
    )


def measure_audit(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Current amenities whose delivered AREA or LENGTH is missing or off by more than ``tolerance``."""
    cur = bronze_current(spark, data_dir, ["GEOMWKT", "AREA", "LENGTH"]).where(F.col("GEOMWKT").isNotNull())
    g = cur.select("OBJECTID", "AREA", "LENGTH", G.prepare(G.geometry_from_wkt(F.col("GEOMWKT"))).alias("p"))
    m = g.select(
        F.col("OBJECTID").alias("objectid"),
        F.col("AREA").alias("delivered_area"),
        F.col("LENGTH").alias("delivered_length"),
        G.area(F.col("p")).alias("computed_area"),
        G.length(F.col("p")).alias("computed_length"),
    )
    off = (
        F.col("delivered_area").isNull()
        | F.col("delivered_length").isNull()
        | (F.abs(F.col("delivered_area") - F.col("computed_area")) > tolerance)
        | (F.abs(F.col("delivered_length") - F.col("computed_length")) > tolerance)
    )
    return m.where(off).select(
        "objectid",
        "delivered_area",
        F.col("computed_area").alias("area"),
        "delivered_length",
        F.col("computed_length").alias("length"),
    )


# ---------------------------------------------------------------------------
# boundary sets against each other


def shape_overlaps(zones: DataFrame) -> DataFrame:
    """Zones of one set that overlap, and codes that have several different shapes.

    A shape that a code holds under several names counts once. Shapes of
    different codes are paired where their boxes meet; those of one code are
    paired wherever they lie, so that shapes apart are reported with area 0.
    """
    shapes = zones.withColumn("zuid", F.xxhash64("zone_set", "zone_code", "zg.edges")).dropDuplicates(["zuid"])
    left = shapes.select(F.struct("zuid", "zone_set", "zone_code").alias("fid"), F.col("zg").alias("g"))
    a, b = F.col("fid.zone_code"), F.col("zone_code")
    same_set = (F.col("fid.zone_set") == F.col("zone_set")) & (F.col("fid.zuid") < F.col("zuid"))
    others = SP.candidate_pairs(left, shapes).where(same_set & (a != b))
    own = left.join(shapes, same_set & (a == b)).select(*others.columns)
    measured = others.unionByName(own).withColumn("overlap", G.overlap_area(F.col("g"), F.col("zg")))
    return measured.where((a == b) | (F.col("overlap") > 0)).groupBy(
        F.col("zone_set"), F.least(a, b).alias("code_a"), F.greatest(a, b).alias("code_b")
    ).agg(F.sum("overlap").alias("overlap_area"))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different zones in one set whose interiors overlap, with the overlap area."""
    return shape_overlaps(_zones(spark, data_dir))


def tract_crosswalk(spark: SparkSession, data_dir: str, old: str = "CENSUSTRACT2010", new: str = "CENSUSTRACT2020") -> DataFrame:
    """Shared area of every overlapping pair of old and new census tracts, and its share of the old tract."""
    olds = _zones(spark, data_dir, [old])
    news = _zones(spark, data_dir, [new])
    feats = olds.select(F.struct(F.col("zone_code").alias("tract")).alias("fid"), F.col("zg").alias("g"))
    pairs = SP.candidate_pairs(feats, news).withColumn("shared", G.overlap_area(F.col("g"), F.col("zg")))
    shared = pairs.where(F.col("shared") > 0).groupBy(F.col("fid.tract").alias("tract_2010"), F.col("zone_code").alias("tract_2020")).agg(
        F.sum("shared").alias("shared_area")
    )
    areas = olds.groupBy(F.col("zone_code").alias("tract_2010")).agg(F.sum(G.area(F.col("zg"))).alias("a"))
    return shared.join(F.broadcast(areas), "tract_2010").select(
        "tract_2010", "tract_2020", "shared_area", (F.col("shared_area") / F.col("a")).alias("share_of_2010")
    )


def enrich_features(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """The 39-column spatial tail for ``features`` (``fid`` and ``geom``), in bronze order."""
    tail = SP.enrich_locations(spark, features, _zones(spark, data_dir), list(ZONE_SETS), PARK_SET, PROJECTION)
    return tail.select("fid", *spatial_tail_columns(silver=False))


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodings, centroid, measures and all zone lookups of every current landed Feature."""
    g = raw_current_geometries(spark, data_dir).select(F.struct("layer_name", "feature_id").alias("fid"), "geom")
    return _unpack_raw(enrich_features(spark, data_dir, g))


def set_coverage(zone_shapes: DataFrame, outline: DataFrame) -> DataFrame:
    """(zone_set, county_share, covered_twice) of every boundary set.

    The share of the outline's area that the zones cover, and the area in square metres
    that lies in two zones or more. A set that tiles the county has 1 and 0. Rows that
    repeat a zone's shape count once. A set without geometry has 0 and 0.
    """
    shape = G.prepare(G.geometry_from_wkt(F.col("geometry_wkt")))["edges"]
    zones = zone_shapes.where("geometry_wkt IS NOT NULL").dropDuplicates(["zone_set", "zone_code", "geometry_wkt"])
    frames = outline.where("geometry_wkt IS NOT NULL").dropDuplicates(["geometry_wkt"])
    sets = zone_shapes.select("zone_set").distinct()
    edges = zones.select(F.col("zone_set").alias("grp"), F.explode(shape).alias("e"), F.lit(False).alias("framing"))
    frame_edges = frames.select(F.explode(shape).alias("e"), F.lit(True).alias("framing"))
    # the outline belongs to each of the few sets
    names = F.array(*[F.lit(r.zone_set) for r in sets.collect()]).cast("array<string>")
    edges = edges.unionByName(frame_edges.select(F.explode(names).alias("grp"), "e", "framing"))
    areas = covered_areas(edges.select("grp", "e.*", "framing"))
    share = F.when(F.col("frame") > 0, F.round(F.least(F.col("framed") / F.col("frame"), F.lit(1.0)), 12))
    twice = F.when(F.col("twice") >= SMALLEST_OVERLAP, F.col("twice"))
    return sets.join(areas, F.col("zone_set") == F.col("grp"), "left").select(
        "zone_set",
        F.coalesce(share, F.lit(0.0)).alias("county_share"),
        F.coalesce(twice, F.lit(0.0)).alias("covered_twice"),
    )


def zone_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the county each boundary set covers, and how much it covers more than once."""
    return set_coverage(_zone_shapes(spark, data_dir), read_table(spark, data_dir, "county_outline"))


def amenity_clusters(spark: SparkSession, data_dir: str, gap: float = SITE_GAP) -> DataFrame:
    """Current amenities grouped into sites: each is at most ``gap`` metres from the next of its site."""
    columns = ("OBJECTID", "GEOMWKT", "INGEST_FILE", "INGEST_TS")
    newest = latest_batch(read_table(spark, data_dir, "bronze_amenity").select(*columns))
    current = latest_per_key(newest, tiebreak=("INGEST_FILE", "GEOMWKT"))
    shapes = current.select(F.col("OBJECTID").alias("fid"), G.prepare(G.geometry_from_wkt(F.col("GEOMWKT"))).alias("g"))
    clusters = cluster_shapes(shapes.where("g IS NOT NULL AND NOT g.is_empty"), gap)
    return clusters.select(F.col("fid").alias("objectid"), F.col("cluster").alias("cluster_id"), "members")


def features_in_window(spark: SparkSession, data_dir: str, window: tuple[float, float, float, float] = MAP_WINDOW) -> DataFrame:
    """Store the current features of all layers by location, then read those that touch one map window."""
    path = fresh_folder(spark, "by-location")
    write_by_location(raw_current_geometries(spark, data_dir), path)
    return read_window(spark, path, window).select(
        "layer_name", "feature_id", F.col("geometry_type").alias("geomtype"), G.to_wkt(F.col("geom")).alias("geomwkt")
    )
