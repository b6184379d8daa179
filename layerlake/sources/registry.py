"""The layer registry: saved layer metadata, its field catalog and stage manifest.

The registry is a table of ``layer_name, url, portal_url, metadata (JSON text),
saved_at``. A layer can be registered more than once; the registration with the
greatest ``saved_at`` is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.casts import split_service_url
from ..spec import (
    GEOMETRY_TYPE,
    GUID_WIDTH,
    IGNORED,
    RENAMES,
    SILVER_TYPES,
    SPATIAL_LAYER_TYPE,
    TEXT_CAP,
    TYPE_PREFIX,
    LayerSpec,
    spatial_tail_columns,
)

METADATA_SCHEMA = "type string, fields array<struct<name: string, type: string, length: int>>"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_registrations(registry: DataFrame) -> DataFrame:
    """One row per layer_name: the registration with the greatest ``saved_at``."""
    w = Window.partitionBy("layer_name").orderBy(F.col("saved_at").desc_nulls_last(), F.xxhash64(*registry.columns))
    return registry.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def load_layer_spec(registry: DataFrame, layer_name: str) -> LayerSpec:
    """Build the ``LayerSpec`` of one layer from its current registration (one row to the driver)."""
    row = (
        registry.where(F.col("layer_name") == layer_name)
        .orderBy(F.col("saved_at").desc_nulls_last())
        .select("metadata")
        .first()
    )
    if row is None:
        raise KeyError(f"layer {layer_name!r} is not registered")
    return LayerSpec.from_metadata(layer_name, row["metadata"])


def field_catalog(registry: DataFrame) -> DataFrame:
    """One row per field of every current registration, in metadata order."""
    meta = current_registrations(registry).select(
        "layer_name", F.from_json("metadata", METADATA_SCHEMA).alias("m")
    )
    return meta.select(
        "layer_name",
        F.col("m.type").alias("layer_type"),
        F.posexplode("m.fields").alias("pos", "f"),
    ).select(
        "layer_name",
        "layer_type",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("field_name"),
        F.col("f.type").alias("field_type"),
        F.col("f.length").cast("int").alias("field_length"),
    )


def _ignored_literal(ignored) -> F.Column:
    return F.array(*[F.lit(n) for n in ignored])


def stage_manifest(registry: DataFrame, ignored=IGNORED) -> DataFrame:
    """Ingestion parameters for every current registration.

    The field list keeps metadata order (``filter`` on the array), drops the
    ignore list exactly, and is joined by ", ". Spatial layers get the
    geometry-enriching transform; tables get the plain one.
    """
    cur = current_registrations(registry).select(
        "layer_name", "url", "portal_url", F.from_json("metadata", METADATA_SCHEMA).alias("m")
    )
    names = F.transform(F.col("m.fields"), lambda f: f["name"])
    kept = F.filter(names, lambda n: ~F.array_contains(_ignored_literal(ignored), n))
    spatial = F.col("m.type") == F.lit(SPATIAL_LAYER_TYPE)
    url = split_service_url(F.col("url"))
    return cur.select(
        "layer_name",
        F.concat(F.lit("gis-raw/"), F.col("layer_name")).alias("raw_path"),
        url["base_url"].alias("base_url"),
        url["service_path"].alias("service_path"),
        F.lit("1=1").alias("filter"),
        F.array_join(kept, ", ").alias("fields"),
        F.when(spatial, F.lit("true")).otherwise(F.lit("false")).alias("return_geometry"),
        F.lower("portal_url").alias("portal"),
        F.lit("geojson_infer_schema").alias("infer_step"),
        F.when(spatial, F.lit("geojson_locations_transform_parquet"))
        .otherwise(F.lit("geojson_parquet"))
        .alias("transform"),
    )


def _clean_name_col(c: F.Column, renames=RENAMES) -> F.Column:
    for old, new in renames:
        c = F.replace(c, F.lit(old), F.lit(new))
    return F.upper(c)


def silver_column_plan(registry: DataFrame, ignored=IGNORED, renames=RENAMES) -> DataFrame:
    """Silver name and type of every field of every current registration.

    Flags fields whose type has no silver cast, and fields whose silver name is
    taken by another kept field or, in a spatial layer, by a spatial-tail column.
    """
    cat = field_catalog(registry)
    prefix_len = len(TYPE_PREFIX)
    short = F.when(
        F.col("field_type").startswith(TYPE_PREFIX), F.expr(f"substring(field_type, {prefix_len + 1})")
    ).otherwise(F.col("field_type"))
    type_map = F.create_map(*[x for k, v in SILVER_TYPES.items() for x in (F.lit(k), F.lit(v))])
    fields = (
        cat.withColumn("short_type", short)
        .where(~F.col("field_name").isin(list(ignored)) & ((F.col("short_type") != GEOMETRY_TYPE) | F.col("short_type").isNull()))
        .withColumn("silver_name", _clean_name_col(F.col("field_name"), renames))
        .withColumn("silver_type", F.element_at(type_map, F.col("short_type")))
    )
    counts = fields.groupBy("layer_name", "silver_name").agg(F.count(F.lit(1)).alias("same_name"))
    tail = F.array(*[F.lit(c) for c in spatial_tail_columns(silver=True)])
    spatial = F.col("layer_type") == F.lit(SPATIAL_LAYER_TYPE)
    collides = (F.col("same_name") > 1) | (spatial & F.array_contains(tail, F.col("silver_name")))
    max_chars = (
        F.when((F.col("short_type") == "String") & (F.col("field_length") < TEXT_CAP), F.col("field_length"))
        .when(F.col("short_type").isin("GlobalID", "GUID"), F.lit(GUID_WIDTH))
        .cast("int")
    )
    return fields.join(counts, ["layer_name", "silver_name"]).select(
        "layer_name",
        F.col("field_name").alias("source_name"),
        "silver_name",
        "silver_type",
        max_chars.alias("max_chars"),
        F.when(F.col("silver_type").isNull(), F.lit("unsupported type"))
        .when(collides, F.lit("name collision"))
        .alias("problem"),
    )
