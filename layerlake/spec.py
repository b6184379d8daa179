"""Layer and field specifications, and the naming constants the jobs share.

A layer's schema is dynamic per layer and fixed per table: it comes from the
layer's saved metadata (a JSON document with ``type`` and ``fields``) and is
turned into plain Python objects once, on the driver, before any plan is built.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# Source field-type tags carry this prefix, e.g. "esriFieldTypeString".
TYPE_PREFIX = "esriFieldType"

# Field names that the jobs never carry into bronze or silver (exact, case-sensitive).
IGNORED = ("X", "Y", "LONGITUDE", "LATITUDE", "AREA", "ASSET_TYPE", "Shape__Area", "Shape__Length")

# Silver column renames: substring replacements applied in this order, then upper-case.
RENAMES = (
    ("SIZE_", "SIZE"),
    ("CREATED_DATE", "CreationDate"),
    ("UPDATED_DATE", "EditDate"),
    ("CREATED_USER", "Creator"),
    ("UPDATED_USER", "Editor"),
)

# Layer type of spatial layers; any other value (including other casing) is a plain table.
SPATIAL_LAYER_TYPE = "Feature Layer"

# Zone boundary sets in bronze column order, and the park outline set.
ZONE_SETS = (
    "COUNCIL2021",
    "LEGISLATIVE2022",
    "CONGRESS2021",
    "PARKPOLICEBEAT",
    "AGRESERVE",
    "REGIONALSERVICECENTER",
    "CENSUSTRACT2020",
    "CENSUSTRACT2010",
)
PARK_SET = "GEOM_PARK_CODE"
ALL_ZONE_SETS = ZONE_SETS + (PARK_SET,)

# Silver lists REGIONALSERVICECENTER before AGRESERVE.
SILVER_ZONE_SETS = (
    "COUNCIL2021",
    "LEGISLATIVE2022",
    "CONGRESS2021",
    "PARKPOLICEBEAT",
    "REGIONALSERVICECENTER",
    "AGRESERVE",
    "CENSUSTRACT2020",
    "CENSUSTRACT2010",
)

GEOMETRY_COLUMNS = ("GEOMWKB", "GEOMWKT", "X", "Y", "LONGITUDE", "LATITUDE", "AREA", "LENGTH", "GEOMTYPE")
SILVER_GEOMETRY_COLUMNS = ("GEOMWKB", "GEOMWKT", "X", "Y", "LONGITUDE", "LATITUDE", "LENGTH", "AREA", "GEOMTYPE")
PARK_COLUMNS = tuple(
    PARK_SET + s for s in ("", "_DOMINANT", "_AREAS", "_NEAREST", "_NEARESTDISTANCE", "_NEARESTAREAS")
)


def zone_columns(zone_set: str) -> tuple[str, str, str]:
    return (zone_set, zone_set + "_DOMINANT", zone_set + "_AREAS")


def spatial_tail_columns(silver: bool = False) -> list[str]:
    """The 39 spatial columns of a spatial layer, in bronze or silver order."""
    geo = SILVER_GEOMETRY_COLUMNS if silver else GEOMETRY_COLUMNS
    sets = SILVER_ZONE_SETS if silver else ZONE_SETS
    cols = list(geo)
    for s in sets:
        cols.extend(zone_columns(s))
    cols.extend(PARK_COLUMNS)
    return cols


LINEAGE_COLUMNS = ("INGEST_FILE", "INGEST_TS")

# Silver Spark type per source type tag (without prefix). Geometry is dropped.
SILVER_TYPES = {
    "String": "string",
    "SmallInteger": "int",
    "Integer": "int",
    "OID": "int",
    "BigInteger": "bigint",
    "GlobalID": "string",
    "GUID": "string",
    "Date": "timestamp_ntz",
    "Double": "decimal(38,8)",
    "Float": "decimal(12,6)",
    "Single": "decimal(12,6)",
    "Blob": "binary",
}
GEOMETRY_TYPE = "Geometry"
TEXT_CAP = 8000
GUID_WIDTH = 36


def clean_name(name: str, renames=RENAMES) -> str:
    """Silver column name: ordered substring replacements, then upper-case."""
    for old, new in renames:
        name = name.replace(old, new)
    return name.upper()


def short_type(tag: str | None) -> str | None:
    if tag is None:
        return None
    return tag[len(TYPE_PREFIX):] if tag.startswith(TYPE_PREFIX) else tag


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: str  # without prefix
    length: int | None = None

    @property
    def is_geometry(self) -> bool:
        return self.type == GEOMETRY_TYPE


@dataclass(frozen=True)
class LayerSpec:
    name: str
    is_spatial: bool
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)
    layer_type: str | None = None

    @staticmethod
    def from_metadata(name: str, metadata: str | dict) -> "LayerSpec":
        doc = json.loads(metadata) if isinstance(metadata, str) else metadata
        fields = tuple(
            FieldSpec(f["name"], short_type(f.get("type")), f.get("length")) for f in doc.get("fields") or []
        )
        ltype = doc.get("type")
        return LayerSpec(name, ltype == SPATIAL_LAYER_TYPE, fields, ltype)

    def kept_fields(self, ignored=IGNORED) -> tuple[FieldSpec, ...]:
        """Fields landed in bronze: every field except the ignore list."""
        return tuple(f for f in self.fields if f.name not in ignored)

    def silver_fields(self, ignored=IGNORED) -> tuple[FieldSpec, ...]:
        """Fields cast into silver: kept fields minus geometry-typed ones."""
        return tuple(f for f in self.kept_fields(ignored) if not f.is_geometry)
