"""Register jobs: current register, versions, and reconciliation with the amenity layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import register as R
from ..operators.hierarchy import rollup
from ..operators.snapshots import current_snapshot
from ..session import fresh_folder
from .tables import AMENITY_LAYER, read_table

DRIFT_LIMIT_METRES = 25.0


# Reference SQL (DuckDB dialect) over ``asset_register`` and ``bronze_amenity``.
CURRENT_ASSETS_CTE = """
assets AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CODE ORDER BY LAST_UPDATE_TS DESC) AS rn FROM asset_register
  ) WHERE rn = 1
)"""

ASSET_REGISTER_CURRENT_SQL = "WITH" + CURRENT_ASSETS_CTE + "\nSELECT * FROM assets"

REGISTER_DUPLICATE_LINKS_SQL = (
    "WITH"
    + CURRENT_ASSETS_CTE
    + """
SELECT lower(GISLAYER) AS gislayer, GISOBJID AS gisobjid, count(*) AS assets, string_agg(CODE, ',' ORDER BY CODE) AS codes
FROM assets WHERE GISOBJID IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""
)

GISOBJID_PRECISION_LOSS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY OBJECTID ORDER BY INGEST_FILE DESC, GlobalID DESC) AS rn
    FROM bronze_amenity WHERE INGEST_TS IS NOT DISTINCT FROM (SELECT max(INGEST_TS) FROM bronze_amenity)
  ) WHERE rn = 1
)
SELECT OBJECTID AS objectid, GISOBJID AS gisobjid, CAST(trim(GISOBJID) AS DECIMAL(20,0)) AS exact,
       CAST(trunc(CAST(trim(GISOBJID) AS DOUBLE)) AS BIGINT) AS via_double
FROM cur
WHERE regexp_matches(trim(GISOBJID), '^[+-]?[0-9]+$')
  AND CAST(trim(GISOBJID) AS DECIMAL(20,0)) <> CAST(trunc(CAST(trim(GISOBJID) AS DOUBLE)) AS DECIMAL(20,0))
"""

REGISTER_LOCATION_DRIFT_SQL = (
    "WITH"
    + CURRENT_ASSETS_CTE
    + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY OBJECTID ORDER BY INGEST_FILE DESC, GlobalID DESC) AS rn
    FROM bronze_amenity WHERE INGEST_TS IS NOT DISTINCT FROM (SELECT max(INGEST_TS) FROM bronze_amenity)
  ) WHERE rn = 1
),
pairs AS (
  SELECT a.CODE, c.OBJECTID, sqrt((a.XLOCATION - c.X) ^ 2 + (a.YLOCATION - c.Y) ^ 2) AS distance
  FROM cur c JOIN assets a
    ON lower(a.GISLAYER) = 'playamenities'
   AND regexp_matches(trim(c.GISOBJID), '^[+-]?[0-9]+$')
   AND CAST(a.GISOBJID AS DECIMAL(38,0)) = CAST(trim(c.GISOBJID) AS DECIMAL(38,0))
  WHERE a.XLOCATION IS NOT NULL AND a.YLOCATION IS NOT NULL AND c.X IS NOT NULL AND c.Y IS NOT NULL
)
SELECT CODE AS code, OBJECTID AS objectid, distance FROM pairs WHERE distance > 25
"""
)


_CURRENT_FEATURES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY OBJECTID ORDER BY INGEST_FILE DESC, GlobalID DESC) AS rn
    FROM bronze_amenity WHERE INGEST_TS IS NOT DISTINCT FROM (SELECT max(INGEST_TS) FROM bronze_amenity)
  ) WHERE rn = 1
),
keyed AS (
  SELECT *, CASE WHEN regexp_matches(trim(GISOBJID), '^[+-]?[0-9]+$')
                 THEN TRY_CAST(TRY_CAST(trim(GISOBJID) AS DECIMAL(38,0)) AS BIGINT) END AS gis_key
  FROM cur
),
linkable AS (SELECT * FROM assets WHERE lower(GISLAYER) = 'playamenities')"""

LAYER_ASSET_JOIN_SQL = (
    "WITH"
    + CURRENT_ASSETS_CTE
    + ","
    + _CURRENT_FEATURES_CTE
    + """
SELECT k.OBJECTID AS GIS_OBJECTID, k.GlobalID AS GIS_GLOBALID, k.GISOBJID AS GIS_GISOBJID, k.PARK_CODE AS GIS_PARK_CODE,
       k.STATUS AS GIS_STATUS, a.CODE AS EAM_CODE, a.DESCRIPTION AS EAM_DESCRIPTION, a.STATUS AS EAM_STATUS,
       a.ASSET_GROUP AS EAM_ASSET_GROUP, a.USER_NAME AS EAM_USER_NAME, a.ASSET_VALUE AS EAM_ASSET_VALUE,
       a.SERVICE_AREA_2040 AS EAM_SERVICE_AREA_2040
FROM keyed k LEFT JOIN linkable a ON a.GISOBJID = k.gis_key
"""
)

REGISTER_UNMATCHED_SQL = (
    "WITH"
    + CURRENT_ASSETS_CTE
    + ","
    + _CURRENT_FEATURES_CTE
    + """
SELECT 'asset' AS side, a.CODE AS id, a.GISOBJID AS gisobjid FROM linkable a
WHERE a.GISOBJID IS NULL OR NOT EXISTS (SELECT 1 FROM keyed k WHERE k.gis_key = a.GISOBJID)
UNION ALL
SELECT 'feature' AS side, k.OBJECTID AS id, k.gis_key AS gisobjid FROM keyed k
WHERE k.gis_key IS NULL OR NOT EXISTS (SELECT 1 FROM linkable a WHERE a.GISOBJID = k.gis_key)
"""
)


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_register")


PARK_VALUE_HISTORY_SQL = """
WITH features AS (
  SELECT INGEST_TS, upper(trim(PARK_CODE)) AS park_code,
         CASE WHEN regexp_full_match(trim(GISOBJID), '[+-]?[0-9]+') THEN TRY_CAST(trim(GISOBJID) AS BIGINT) END AS id
  FROM bronze_amenity WHERE INGEST_TS IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY INGEST_TS, OBJECTID
    ORDER BY INGEST_FILE DESC NULLS LAST, PARK_CODE DESC NULLS LAST, GISOBJID DESC NULLS LAST) = 1
),
held AS (
  SELECT s.INGEST_TS, a.* FROM (SELECT DISTINCT INGEST_TS FROM features) s
  JOIN asset_register a ON a.LAST_UPDATE_TS <= CAST(replace(s.INGEST_TS, 'Z', '') AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY s.INGEST_TS, a.CODE ORDER BY a.LAST_UPDATE_TS DESC) = 1
),
linked AS (
  SELECT DISTINCT f.INGEST_TS, f.park_code, h.CODE, h.ASSET_VALUE
  FROM features f JOIN held h ON h.INGEST_TS = f.INGEST_TS AND h.GISOBJID = f.id AND lower(h.GISLAYER) = 'playamenities'
),
worth AS (SELECT INGEST_TS, park_code, count(*) AS assets, sum(ASSET_VALUE) AS asset_value FROM linked GROUP BY ALL),
parks AS (SELECT INGEST_TS, park_code, count(*) AS amenities FROM features WHERE park_code <> '' GROUP BY ALL)
SELECT INGEST_TS AS ingest_ts, park_code, amenities, coalesce(assets, 0) AS assets, coalesce(asset_value, 0) AS asset_value
FROM parks LEFT JOIN worth USING (INGEST_TS, park_code)
"""

FEATURE_COLUMNS = ("OBJECTID", "GlobalID", "GISOBJID", "PARK_CODE", "STATUS", "X", "Y", "INGEST_FILE", "INGEST_TS")


def _current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current amenities, reading only the columns the register jobs use."""
    return current_snapshot(read_table(spark, data_dir, "bronze_amenity").select(*FEATURE_COLUMNS))


def merge_register_export(spark: SparkSession, export: DataFrame, table_path: str) -> DataFrame:
    """Upsert an export into the current register stored at ``table_path``.

    The merged state is checkpointed before the table folder is replaced, which
    cuts its lineage to the files being overwritten.
    """
    from ..session import checkpoint_dir, path_exists

    current = spark.read.parquet(table_path) if path_exists(spark, table_path) else None
    merged = R.upsert_current(current, export)
    if current is not None:
        checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def asset_register_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current register after upserting the export (newest version of every asset)."""
    path = fresh_folder(spark, "register") + "/current"
    return merge_register_export(spark, _register(spark, data_dir), path)


def asset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every asset with validity intervals and changed columns."""
    return R.asset_versions(_register(spark, data_dir))


def register_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """GIS features claimed by more than one current asset record."""
    return R.duplicate_links(R.current_assets(_register(spark, data_dir)))


def register_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity-layer assets with no current feature, and current features with no asset."""
    return R.unmatched(
        _current_features(spark, data_dir), R.current_assets(_register(spark, data_dir)), AMENITY_LAYER
    )


def layer_asset_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current amenities left-joined to their current asset records, columns prefixed by source."""
    features = R.with_gis_key(_current_features(spark, data_dir))
    assets = R.layer_assets(R.current_assets(_register(spark, data_dir)), AMENITY_LAYER).where(
        F.col("GISOBJID").isNotNull()
    )
    return R.join_prefixed(
        features,
        assets,
        "__gis_key",
        "GISOBJID",
        ("GIS", "EAM"),
        "left",
        ["OBJECTID", "GlobalID", "GISOBJID", "PARK_CODE", "STATUS"],
        ["CODE", "DESCRIPTION", "STATUS", "ASSET_GROUP", "USER_NAME", "ASSET_VALUE", "SERVICE_AREA_2040"],
    )


def register_location_drift(spark: SparkSession, data_dir: str, limit: float = DRIFT_LIMIT_METRES) -> DataFrame:
    """Linked asset records whose stored point lies more than ``limit`` from the feature's point."""
    pairs = R.link_features(_current_features(spark, data_dir), R.current_assets(_register(spark, data_dir)), AMENITY_LAYER)
    d = F.sqrt((F.col("XLOCATION") - F.col("X")) ** 2 + (F.col("YLOCATION") - F.col("Y")) ** 2)
    return (
        pairs.where(
            F.col("XLOCATION").isNotNull() & F.col("YLOCATION").isNotNull() & F.col("X").isNotNull() & F.col("Y").isNotNull()
        )
        .select(F.col("CODE").alias("code"), F.col("OBJECTID").alias("objectid"), d.alias("distance"))
        .where(F.col("distance") > F.lit(limit))
    )


def gisobjid_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current features whose integer GIS id changes when read through a double."""
    cur = _current_features(spark, data_dir)
    t = F.trim(F.col("GISOBJID"))
    exact = t.try_cast("decimal(20,0)")
    via_double = t.try_cast("double").try_cast("bigint")
    return (
        cur.where(t.rlike(r"^[+-]?[0-9]+$"))
        .select(
            F.col("OBJECTID").alias("objectid"),
            F.col("GISOBJID").alias("gisobjid"),
            exact.alias("exact"),
            via_double.alias("via_double"),
        )
        .where(~F.col("exact").eqNullSafe(F.col("via_double").cast("decimal(20,0)")))
    )


def asset_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every current asset is worth with all its components, and where it stands in the hierarchy."""
    assets = R.current_assets(_register(spark, data_dir).select("CODE", "PARENT", "ASSET_VALUE", "LAST_UPDATE_TS"))
    totals = rollup(assets.select(F.col("CODE").alias("node"), F.col("PARENT").alias("parent"), F.col("ASSET_VALUE").alias("value")))
    return totals.select(F.col("node").alias("code"), "components", F.col("total").alias("total_value"), "depth", "top")


def register_link_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest free feature of the same category for every amenity asset without a feature."""
    columns = ("OBJECTID", "GlobalID", "GISOBJID", "CATEGORY", "X", "Y", "INGEST_FILE", "INGEST_TS")
    features = current_snapshot(read_table(spark, data_dir, "bronze_amenity").select(*columns))
    return R.link_proposals(features, R.current_assets(_register(spark, data_dir)), AMENITY_LAYER)


def park_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each park's amenities were worth at every snapshot, by the register records in force then."""
    columns = ("OBJECTID", "PARK_CODE", "GISOBJID", "INGEST_FILE", "INGEST_TS")
    features = read_table(spark, data_dir, "bronze_amenity").select(*columns)
    return R.value_history(features, _register(spark, data_dir), AMENITY_LAYER)
