"""Registry jobs: field catalog, stage manifest and silver column plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import registry as G
from .tables import read_table


# Reference SQL (DuckDB dialect) over ``layer_registry``.
CURRENT_REGISTRATIONS_CTE = """
reg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY layer_name ORDER BY saved_at DESC) AS rn FROM layer_registry
  ) WHERE rn = 1
)"""

FIELD_CATALOG_SQL = (
    "WITH"
    + CURRENT_REGISTRATIONS_CTE
    + """,
f AS (
  SELECT layer_name, json_extract_string(metadata, '$.type') AS layer_type, metadata,
         unnest(range(CAST(json_array_length(metadata, '$.fields') AS BIGINT))) AS i
  FROM reg
)
SELECT layer_name, layer_type, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(metadata, '$.fields[' || i || '].name') AS field_name,
       json_extract_string(metadata, '$.fields[' || i || '].type') AS field_type,
       CAST(json_extract(metadata, '$.fields[' || i || '].length') AS INTEGER) AS field_length
FROM f
"""
)

STAGE_MANIFEST_SQL = (
    "WITH"
    + CURRENT_REGISTRATIONS_CTE
    + """
SELECT layer_name,
       'gis-raw/' || layer_name AS raw_path,
       nullif(regexp_extract(url, '^([^:/?#]+://[^/]*)', 1), '') AS base_url,
       nullif(regexp_extract(url, '^[^:/?#]+://[^/]*/(.*)$', 1), '') AS service_path,
       '1=1' AS filter,
       array_to_string(list_filter(json_extract_string(metadata, '$.fields[*].name'),
           lambda x: x NOT IN ('X', 'Y', 'LONGITUDE', 'LATITUDE', 'AREA', 'ASSET_TYPE', 'Shape__Area', 'Shape__Length')), ', ') AS fields,
       CASE WHEN json_extract_string(metadata, '$.type') = 'Feature Layer' THEN 'true' ELSE 'false' END AS return_geometry,
       lower(portal_url) AS portal,
       'geojson_infer_schema' AS infer_step,
       CASE WHEN json_extract_string(metadata, '$.type') = 'Feature Layer'
            THEN 'geojson_locations_transform_parquet' ELSE 'geojson_parquet' END AS transform
FROM reg
"""
)


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of every registered layer, from the saved metadata."""
    return G.field_catalog(read_table(spark, data_dir, "layer_registry"))


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion parameters of every registered layer."""
    return G.stage_manifest(read_table(spark, data_dir, "layer_registry"))


def silver_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver column name and type per field, with unsupported types and collisions flagged."""
    return G.silver_column_plan(read_table(spark, data_dir, "layer_registry"))
