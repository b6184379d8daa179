"""The raw zone: GeoJSON Features as landed, one Feature per row.

Rows carry ``source_file`` (``gis-raw/<layer>/<fetch stamp>/page-....geojson``),
``layer_name``, ``fetched_at``, ``landed_at`` and the Feature JSON text. The
third path segment is the fetch stamp, ``yyyyMMddTHHmmssZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_text import as_written, last_of_each, marked, members_as_text

RAW_SCHEMA = "source_file string, layer_name string, fetched_at timestamp_ntz, landed_at timestamp_ntz, feature string"
FEATURE_SCHEMA = "id string, geometry struct<type: string, coordinates: string>, properties map<string, string>"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read landed rows with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def fetch_stamp(source_file: Column) -> Column:
    return F.element_at(F.split(source_file, "/"), 3)


def stamp_to_iso(stamp: Column) -> Column:
    """``yyyyMMddTHHmmssZ`` -> ``yyyy-MM-ddTHH:mm:ssZ`` (fixed-width ISO 8601 UTC)."""
    return F.regexp_replace(
        stamp, r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z$", "$1-$2-$3T$4:$5:$6Z"
    )


def feature_id(feature: Column) -> Column:
    """The id of a Feature as an integer; NULL when it has none or another kind of id."""
    return F.from_json(feature, "id bigint")["id"]


def parse_features(raw: DataFrame, failfast: bool = False) -> DataFrame:
    """Adds ``feature_id``, ``geometry_type``, ``coordinates`` (JSON text) and ``members``.

    ``members`` are the Feature's properties, marked as in ``functions.json_text``.
    A Feature's members may come in any order. With ``failfast`` malformed Feature
    JSON fails the job instead of giving NULLs.
    """
    opts = {"mode": "FAILFAST"} if failfast else {}
    parsed = F.from_json(marked(F.col("feature")), FEATURE_SCHEMA, opts)
    return raw.withColumn("__f", parsed).select(
        *raw.columns,
        as_written(F.col("__f.id")).try_cast("bigint").alias("feature_id"),
        F.col("__f.geometry.type").alias("geometry_type"),
        F.col("__f.geometry.coordinates").alias("coordinates"),
        last_of_each(F.col("__f.properties")).alias("members"),
    )


def with_properties(df: DataFrame) -> DataFrame:
    """Adds ``properties``: member name -> value text (numbers as written, NULL kept)."""
    return df.withColumn("properties", members_as_text(F.col("members")))


def current_features(raw: DataFrame) -> DataFrame:
    """Per layer, the parsed rows of its newest fetch; one per Feature id.

    The newest fetch of each layer is a small aggregate over file names alone,
    broadcast back, so Features of earlier fetches are never parsed. Among rows of
    one id the greatest ``source_file``, then the greatest Feature text, wins. The
    reduction is a hash aggregate keyed by (layer, id), so the hot layer is spread
    over many tasks.
    """
    fetch = fetch_stamp(F.col("source_file"))
    newest = raw.groupBy("layer_name").agg(F.max(fetch).alias("__newest"))
    latest = raw.join(
        F.broadcast(newest), (raw["layer_name"] == newest["layer_name"]) & (fetch == newest["__newest"]), "left_semi"
    )
    rest = [c for c in raw.columns if c not in ("layer_name", "source_file", "feature")]
    best = latest.groupBy("layer_name", feature_id(F.col("feature")).alias("__id")).agg(
        F.max(F.struct("source_file", "feature", *rest)).alias("__r")
    )
    return parse_features(best.select("layer_name", "__r.*")).withColumn("fetch", fetch)
