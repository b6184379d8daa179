"""Spatial jobs over made-up tables with missing parks, empty zones and absent sets, and over the small ones."""

import json

import pytest

from layerlake.functions.geometry import POINT
from layerlake.plans import spatial
from layerlake.plans.tables import table_path
from layerlake.sources.raw import RAW_SCHEMA
from layerlake.spec import PARK_SET, ZONE_SETS

SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"


def point(number, x, y, layer="Trees"):
    feature = {"type": "Feature", "id": number, "properties": {}, "geometry": {"type": POINT, "coordinates": [x, y]}}
    return (f"gis-raw/{layer}/20240101T000000Z/page-1.geojson", layer, None, None, json.dumps(feature))


@pytest.fixture
def tables(spark, tmp_path):
    def write(zones, bronze=()):
        folder = str(tmp_path)
        spark.createDataFrame([point(1, 5, 5), point(2, 13, 14)], RAW_SCHEMA).write.parquet(table_path(folder, "raw_features"))
        zones = spark.createDataFrame([(s, c, c, g) for s, c, g in zones], "zone_set string, zone_code string, zone_name string, geometry_wkt string")
        zones.write.parquet(table_path(folder, "zone_shapes"))
        columns = ["OBJECTID", "GlobalID", "INGEST_FILE", "INGEST_TS", "GEOMWKT", *ZONE_SETS, PARK_SET]
        rows = [tuple(r.get(c) for c in columns) for r in bronze]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(table_path(folder, "bronze_amenity"))
        return folder

    return write


def test_nearest_park_with_and_without_parks(spark, tables):
    folder = tables([("COUNCIL2021", "1", SQUARE), (PARK_SET, "gone", None)])
    assert sorted(tuple(r) for r in spatial.nearest_park(spark, folder).collect()) == [("Trees", 1, None, None, None), ("Trees", 2, None, None, None)]


def test_the_tail_names_touching_and_distant_parks(spark, tables):
    folder = tables([("COUNCIL2021", "1", SQUARE), (PARK_SET, "b", SQUARE), (PARK_SET, "a", SQUARE)])
    tail = {r.feature_id: r for r in spatial.enrich_locations(spark, folder).collect()}
    assert (tail[1].X, tail[1].Y, tail[1].AREA, tail[1].LENGTH, tail[1].GEOMTYPE, tail[1].GEOMWKT) == (5, 5, 0, 0, "Point", "POINT (5.0 5.0)")
    assert (tail[1].COUNCIL2021, tail[1].COUNCIL2021_DOMINANT, tail[1].COUNCIL2021_AREAS) == ("1", "1", '{"1":0.0000}')
    assert tail[2].COUNCIL2021 is None and tail[1].AGRESERVE is None
    near = [tuple(getattr(tail[n], f"{PARK_SET}{c}") for c in ("", "_NEAREST", "_NEARESTDISTANCE", "_NEARESTAREAS")) for n in (1, 2)]
    assert near == [("a,b", "a", 0.0, '{"a":0.0000,"b":0.0000}'), (None, "a", 5.0, '{"a":0.0000,"b":0.0000}')]


def test_empty_zones_have_rows_and_absent_sets_are_audited(spark, tables):
    bronze = [{"OBJECTID": "7", "INGEST_TS": "2024", "GEOMWKT": "POINT (5 5)", "COUNCIL2021": "1", "AGRESERVE": "R9"}]
    folder = tables([("COUNCIL2021", "1", SQUARE), ("COUNCIL2021", "2", "POLYGON EMPTY"), ("COUNCIL2021", "3", None)], bronze)
    assert sorted(tuple(r) for r in spatial.amenities_per_zone(spark, folder).collect()) == [("COUNCIL2021", "1", 1), ("COUNCIL2021", "2", 0)]
    assert sorted(tuple(r)[2:] for r in spatial.features_per_zone(spark, folder).collect()) == [("1", 1), ("2", 0)]
    assert sorted(tuple(r) for r in spatial.meadow_area_by_council(spark, folder).collect()) == [(c, 0.0, 0) for c in "123"]
    assert [tuple(r) for r in spatial.lookup_audit(spark, folder).collect()] == [("7", "AGRESERVE", "R9", None)]


def test_tail_agrees_with_the_single_jobs(spark, odd):
    tail = {(r.layer_name, r.feature_id): r for r in spatial.enrich_locations(spark, odd).collect()}
    for r in spatial.nearest_park(spark, odd).collect():
        row = tail[r.layer_name, r.feature_id]
        assert (row[f"{PARK_SET}_NEAREST"], row[f"{PARK_SET}_NEARESTAREAS"]) == (r.park_code, r.nearest_areas)
        assert row[f"{PARK_SET}_NEARESTDISTANCE"] == pytest.approx(r.distance)
    for r in spatial.zone_overlay(spark, odd).collect():
        assert tail[r.layer_name, r.feature_id][r.zone_set] == r.codes
    for r in spatial.zone_dominant(spark, odd).collect():
        assert tail[r.layer_name, r.feature_id][f"{r.zone_set}_DOMINANT"] == r.dominant
