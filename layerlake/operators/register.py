"""Asset-register operators: current register, version history, links to GIS features.

The register export holds one row per asset version (``CODE``,
``LAST_UPDATE_TS``); rows equal in both are copies. A register asset links to
a GIS feature of a layer when its lower-cased ``GISLAYER`` names the layer and
its ``GISOBJID`` equals the exact integer value of the feature's ``GISOBJID``
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import exact_bigint
from .columns import prefix_columns
from .nearest import nearest_points

VERSION_IGNORED = ("LASTSAVED", "INPUT_FILE", "LAST_UPDATE_TS")


def current_assets(register: DataFrame, key: str = "CODE", ts: str = "LAST_UPDATE_TS") -> DataFrame:
    """Newest version of every asset.

    A hash aggregate keeps the row with the greatest timestamp per key; it
    combines map-side, so a hot key never gathers its rows in one task.
    """
    cols = register.columns
    best = register.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(ts)).alias("__r"))
    return best.select(*[F.col("__r." + c).alias(c) for c in cols])


def upsert_current(current: DataFrame | None, export: DataFrame, key: str = "CODE", ts: str = "LAST_UPDATE_TS") -> DataFrame:
    """Merge an export into a current register: newer versions replace, older never do.

    The merge is a union reduced by the newest version per key, so applying the
    same export twice, or an older export after a newer one, changes nothing.
    """
    both = export if current is None else current.unionByName(export)
    return current_assets(both, key, ts)


def asset_versions(register: DataFrame, key: str = "CODE", ts: str = "LAST_UPDATE_TS") -> DataFrame:
    """One row per asset version with its validity interval and the columns that changed.

    ``changed`` lists, sorted and comma-joined, the columns (other than the
    load bookkeeping columns) whose value differs from the previous version,
    NULL equal to NULL; NULL for the first version.
    """
    versions = register.dropDuplicates([key, ts])
    compared = [c for c in register.columns if c not in VERSION_IGNORED and c != key]
    w = Window.partitionBy(key).orderBy(ts)
    with_prev = versions.select(
        F.col(key),
        F.col(ts),
        F.col("STATUS"),
        F.row_number().over(w).alias("version"),
        F.lead(ts).over(w).alias("valid_to"),
        *[F.lag(F.col(c)).over(w).alias("__prev_" + c) for c in compared],
        *[F.col(c).alias("__cur_" + c) for c in compared],
    )
    diffs = F.array_compact(
        F.array(
            *[
                F.when(~F.col("__cur_" + c).eqNullSafe(F.col("__prev_" + c)), F.lit(c))
                for c in sorted(compared)
            ]
        )
    )
    return with_prev.select(
        F.col(key).alias("code"),
        F.col("version").cast("int").alias("version"),
        F.col(ts).alias("valid_from"),
        F.col("valid_to"),
        F.col("STATUS").alias("status"),
        F.when(F.col("version") == 1, F.lit(None).cast("string"))
        .otherwise(F.array_join(F.array_sort(diffs), ","))
        .alias("changed"),
    )


def layer_assets(assets: DataFrame, layer: str) -> DataFrame:
    """Current assets that claim features of ``layer`` (lower-cased comparison)."""
    return assets.where(F.lower(F.col("GISLAYER")) == F.lit(layer.lower()))


def in_force(register: DataFrame, snapshots: list[str], key: str = "CODE", ts: str = "LAST_UPDATE_TS") -> DataFrame:
    """The record of every asset in force at each snapshot: the register's columns and ``snapshot``.

    That is the asset's newest record not after the snapshot. ``snapshots`` are ISO 8601
    times in UTC, one per load. Each record is filed under the first snapshot that can see
    it, where only the newest of an asset stays; it then holds until the next one is
    filed. No record is compared with another asset's or with every snapshot's.
    """
    ordered = sorted(snapshots)
    times = F.array(*[F.lit(s) for s in ordered]).cast("array<string>")
    earlier = F.size(F.filter(times, lambda s: s.cast("timestamp_ntz") < F.col(ts).cast("timestamp_ntz")))
    record = F.struct(ts, *[c for c in register.columns if c != ts])
    newest = register.where(F.col(ts).isNotNull()).groupBy(key, (earlier + 1).alias("__from")).agg(F.max(record).alias("__r"))
    newest = newest.where(F.col("__from") <= len(ordered))
    until = F.lead("__from", 1, len(ordered) + 1).over(Window.partitionBy(key).orderBy("__from")) - 1
    held = newest.withColumn("__until", until).select("__r.*", F.explode(F.sequence("__from", "__until")).alias("__n"))
    return held.withColumn("snapshot", F.element_at(times, F.col("__n"))).drop("__n")


def value_history(features: DataFrame, register: DataFrame, layer: str) -> DataFrame:
    """(ingest_ts, park_code, amenities, assets, asset_value) per snapshot and park.

    ``features`` is the layer's bronze history. An asset counts once in every park that
    holds a feature it links to, with its record in force at the snapshot. Values are
    summed per feature id before they meet the features, so an id that many assets or
    features share is one row on either side. NULL values count as 0.

    The values are as many as the snapshots times the linked assets, however small the
    register is, so they are joined by a shuffle and never broadcast.
    """
    snapshots = [r[0] for r in features.select("INGEST_TS").where("INGEST_TS IS NOT NULL").distinct().collect()]
    held = layer_assets(in_force(register.select("CODE", "GISOBJID", "GISLAYER", "ASSET_VALUE", "LAST_UPDATE_TS"), snapshots), layer)
    worth = held.where("GISOBJID IS NOT NULL").groupBy(F.col("snapshot").alias("INGEST_TS"), F.col("GISOBJID").alias("__gis_key")).agg(
        F.count("*").alias("assets"), F.sum("ASSET_VALUE").alias("value")
    )
    newest = F.max(F.struct("INGEST_FILE", "PARK_CODE", "GISOBJID")).alias("f")
    kept = features.where("INGEST_TS IS NOT NULL").groupBy("INGEST_TS", "OBJECTID").agg(newest).select("INGEST_TS", "f.*")
    parks = with_gis_key(kept.withColumn("park_code", F.upper(F.trim("PARK_CODE")))).where("park_code != ''")
    ids = parks.groupBy("INGEST_TS", "park_code", "__gis_key").agg(F.count("*").alias("amenities"))
    return ids.join(worth.hint("merge"), ["INGEST_TS", "__gis_key"], "left").groupBy(F.col("INGEST_TS").alias("ingest_ts"), "park_code").agg(
        F.sum("amenities").alias("amenities"),
        F.coalesce(F.sum("assets"), F.lit(0)).alias("assets"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("asset_value"),
    )


def with_gis_key(features: DataFrame, column: str = "GISOBJID") -> DataFrame:
    """Adds ``__gis_key``: the exact integer of the trimmed id text, NULL when not an integer."""
    return features.withColumn("__gis_key", exact_bigint(F.col(column)))


def link_features(features: DataFrame, assets: DataFrame, layer: str, how: str = "inner") -> DataFrame:
    """Pairs of current features and the current assets that link to them.

    Assets without an id never link, so they are filtered out before the join;
    the join is an equi-join on the integer id.
    """
    f = with_gis_key(features)
    a = layer_assets(assets, layer).where(F.col("GISOBJID").isNotNull())
    return f.join(a.withColumnRenamed("GISOBJID", "__asset_gisobjid"), F.col("__gis_key") == F.col("__asset_gisobjid"), how)


def join_prefixed(left: DataFrame, right: DataFrame, left_on: str, right_on: str, prefixes=("GIS", "EAM"),
                  how: str = "left", left_columns=None, right_columns=None) -> DataFrame:
    """Join two sources with every column renamed ``<PREFIX>_<NAME>`` by its source."""
    lp, rp = prefixes
    lcols = list(left_columns or left.columns)
    rcols = list(right_columns or right.columns)
    lk, rk = "__lk", "__rk"
    lside = prefix_columns(left.withColumn(lk, F.col(left_on)), lp, lcols + [lk], upper=True)
    rside = prefix_columns(right.withColumn(rk, F.col(right_on)), rp, rcols + [rk], upper=True)
    out = lside.join(rside, F.col(f"{lp}_{lk.upper()}") == F.col(f"{rp}_{rk.upper()}"), how)
    return out.drop(f"{lp}_{lk.upper()}", f"{rp}_{rk.upper()}")


def duplicate_links(assets: DataFrame) -> DataFrame:
    """GIS features claimed by more than one current asset: count and sorted codes."""
    return (
        assets.where(F.col("GISOBJID").isNotNull())
        .groupBy(F.lower(F.col("GISLAYER")).alias("gislayer"), F.col("GISOBJID").alias("gisobjid"))
        .agg(F.count(F.lit(1)).alias("assets"), F.array_join(F.array_sort(F.collect_list("CODE")), ",").alias("codes"))
        .where(F.col("assets") >= 2)
    )


def unlinked(features: DataFrame, assets: DataFrame, layer: str) -> tuple[DataFrame, DataFrame]:
    """The layer's assets that link to no feature, and the features that no asset links to."""
    keyed, own = with_gis_key(features), layer_assets(assets, layer)
    feature_keys = keyed.select(F.col("__gis_key").alias("GISOBJID")).dropna().distinct()
    asset_keys = own.select(F.col("GISOBJID").alias("__gis_key")).dropna().distinct()
    return own.join(feature_keys, "GISOBJID", "left_anti"), keyed.join(asset_keys, "__gis_key", "left_anti")


def link_proposals(features: DataFrame, assets: DataFrame, layer: str) -> DataFrame:
    """(code, objectid, distance): for each unlinked asset the nearest free feature of its category.

    Categories compare without case and outer spaces. Both are NULL when the asset lacks
    a coordinate or a category, or no free feature has that category.
    """
    open_assets, free = unlinked(features, assets, layer)
    category = F.lower(F.trim("CATEGORY")).alias("grp")
    points = free.select(F.col("OBJECTID").alias("point"), category, F.col("X").alias("x"), F.col("Y").alias("y"))
    queries = open_assets.select(F.col("CODE").alias("query"), category, F.col("XLOCATION").alias("x"), F.col("YLOCATION").alias("y"))
    found = nearest_points(queries, points)
    return open_assets.join(found, F.col("CODE") == F.col("query"), "left").select(
        F.col("CODE").alias("code"), F.col("point").alias("objectid"), "distance"
    )


def unmatched(features: DataFrame, assets: DataFrame, layer: str) -> DataFrame:
    """Assets of the layer that link to no current feature, and features no asset links to."""
    lonely_assets, lonely_features = unlinked(features, assets, layer)
    return lonely_assets.select(F.lit("asset").alias("side"), F.col("CODE").alias("id"), F.col("GISOBJID").alias("gisobjid")).unionByName(
        lonely_features.select(F.lit("feature").alias("side"), F.col("OBJECTID").alias("id"), F.col("__gis_key").alias("gisobjid"))
    )
