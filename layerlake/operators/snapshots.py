"""Snapshot operators over bronze history and raw fetches.

Bronze holds every snapshot of a layer; ``INGEST_TS`` (fixed-width ISO text)
names the snapshot and ``OBJECTID`` text names the feature. The current state
is the newest snapshot without duplicates. It is computed as a global maximum
(one tiny aggregate, broadcast back as a semi-join) followed by a per-key
top-1, which avoids the single-partition window that a global RANK would need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small

KEY = "OBJECTID"
TS = "INGEST_TS"
FILE = "INGEST_FILE"


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A deterministic hash of all columns but ``exclude``, used only to break exact ties."""
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in exclude])


def latest_batch(df: DataFrame, ts: str = TS, literal: bool = False) -> DataFrame:
    """Rows tied for the table's greatest ``ts`` (compared as text).

    NULL timestamps are never newest unless every timestamp is NULL, in which
    case all rows are the newest batch. With ``literal=True`` the maximum is
    fetched to the driver as one value and filtered on, so that a bronze table
    partitioned by ``ts`` prunes every older snapshot at the scan.
    """
    if literal:
        newest = df.agg(F.max(ts)).first()[0]
        if newest is None:
            return df
        return df.where(F.col(ts) == F.lit(newest))
    newest = df.agg(F.max(ts).alias("__newest"))
    return df.join(F.broadcast(newest), F.col(ts).eqNullSafe(F.col("__newest")), "left_semi")


def latest_per_key(df: DataFrame, key: str = KEY, ts: str = TS, tiebreak: tuple[str, ...] | None = None) -> DataFrame:
    """The newest row of each key: greatest ``ts``, then greatest ``tiebreak`` columns.

    Keys compare exactly as text; NULL keys form one group. The planner turns the
    rank-1 filter into a per-partition group limit before and after the shuffle.
    """
    if tiebreak is None:
        tiebreak = _tiebreak(df)
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    order.append(row_fingerprint(df).desc())
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


TIEBREAK = (FILE, "GlobalID")


def _tiebreak(df: DataFrame) -> tuple[str, ...]:
    """Greatest file, then greatest GlobalID when present, so that every job picks the same row."""
    return tuple(c for c in TIEBREAK if c in df.columns)


def current_snapshot(df: DataFrame, key: str = KEY, ts: str = TS, literal: bool = False) -> DataFrame:
    """Newest batch, one row per key (greatest ``INGEST_FILE``, then greatest ``GlobalID``).

    A key missing from the newest batch is deleted: the newest batch is the
    complete state of the layer.
    """
    return latest_per_key(latest_batch(df, ts, literal), key, ts)


def preview(df: DataFrame, n: int = 10, order_by: list[Column] | None = None) -> DataFrame:
    """A look at ``n`` rows; ordered when ``order_by`` is given, so that it repeats."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def snapshot_index(df: DataFrame, ts: str = TS) -> DataFrame:
    """The distinct non-NULL snapshots with their position (1 = oldest) and successor.

    The snapshot list is small (one row per load), so the numbering window runs
    over the distinct list only, never over the rows.
    """
    snaps = df.where(F.col(ts).isNotNull()).select(F.col(ts).alias("snapshot")).distinct()
    w = Window.orderBy("snapshot")
    return snaps.select(
        "snapshot",
        F.row_number().over(w).alias("snap_idx"),
        F.lead("snapshot").over(w).alias("next_snapshot"),
    )


def one_row_per_snapshot_key(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Within each snapshot, one row per non-NULL key: the greatest ``INGEST_FILE``."""
    base = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
    order = [F.col(c).desc_nulls_last() for c in _tiebreak(base)] + [row_fingerprint(base).desc()]
    w = Window.partitionBy(ts, key).orderBy(*order)
    return base.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def attribute_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (FILE, TS)]


def _indexed_versions(df: DataFrame, key: str = KEY, ts: str = TS):
    rows = one_row_per_snapshot_key(df, key, ts)
    attrs = [c for c in attribute_columns(rows) if c != key]
    snaps = broadcast_if_small(snapshot_index(df, ts))
    rows = rows.select(
        F.col(key).alias("objectid"),
        F.col(ts).alias("snapshot"),
        F.struct(*[F.col(c) for c in attrs]).alias("attrs"),
        *[F.col(c) for c in ("STATUS", "CONDITION") if c in rows.columns],
    ).join(snaps, "snapshot")
    return rows, snaps


def snapshot_changes(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Change feed between consecutive snapshots: 'added', 'deleted' or 'changed' per key.

    The first snapshot reports every key as added. Attribute equality treats
    NULL as equal to NULL. One window per key orders that key's versions; a key
    present in a snapshot and missing from the next is reported as deleted in
    that next snapshot.
    """
    rows, _ = _indexed_versions(df, key, ts)
    w = Window.partitionBy("objectid").orderBy("snap_idx")
    seq = (
        rows.withColumn("prev_idx", F.lag("snap_idx").over(w))
        .withColumn("prev_attrs", F.lag("attrs").over(w))
        .withColumn("next_idx", F.lead("snap_idx").over(w))
    )
    present = seq.select(
        "snapshot",
        "objectid",
        F.when(F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("snap_idx") - 1), F.lit("added"))
        .when(~F.col("attrs").eqNullSafe(F.col("prev_attrs")), F.lit("changed"))
        .alias("change"),
    ).where(F.col("change").isNotNull())
    gone = seq.where(
        F.col("next_snapshot").isNotNull()
        & (F.col("next_idx").isNull() | (F.col("next_idx") != F.col("snap_idx") + 1))
    ).select(F.col("next_snapshot").alias("snapshot"), "objectid", F.lit("deleted").alias("change"))
    return present.unionByName(gone).select(F.col("snapshot").alias("ingest_ts"), "objectid", "change")


def feature_history(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Validity intervals of each feature version (slowly changing history).

    A version is a maximal run of consecutive snapshots in which the key is
    present with the same attributes; a key that vanishes and returns starts a
    new version. ``valid_to`` is the snapshot after the run, NULL when the run
    reaches the newest snapshot.
    """
    rows, snaps = _indexed_versions(df, key, ts)
    w = Window.partitionBy("objectid").orderBy("snap_idx")
    starts = (
        rows.withColumn("prev_idx", F.lag("snap_idx").over(w))
        .withColumn("prev_attrs", F.lag("attrs").over(w))
        .withColumn(
            "is_start",
            (
                F.col("prev_idx").isNull()
                | (F.col("prev_idx") != F.col("snap_idx") - 1)
                | ~F.col("attrs").eqNullSafe(F.col("prev_attrs"))
            ).cast("int"),
        )
        .withColumn("version", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    runs = starts.groupBy("objectid", "version").agg(
        F.min_by("snapshot", "snap_idx").alias("valid_from"),
        F.max_by("next_snapshot", "snap_idx").alias("valid_to"),
        F.min_by(F.col("STATUS"), "snap_idx").alias("status"),
        F.min_by(F.col("CONDITION"), "snap_idx").alias("condition"),
    )
    return runs.select(
        "objectid", F.col("version").cast("int").alias("version"), "valid_from", "valid_to", "status", "condition"
    )


def deleted_features(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Keys seen in some snapshot but absent from the newest, with when they were last seen.

    One aggregate per key keeps the greatest (snapshot, file) row; the newest
    snapshot is a single value fetched first.
    """
    base = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    newest = base.agg(F.max(ts)).first()[0]
    last = base.groupBy(key).agg(F.max(F.struct(F.col(ts), F.col(FILE), F.col("GlobalID"))).alias("m"))
    return last.where(F.col("m." + ts) < F.lit(newest)).select(
        F.col(key).alias("objectid"),
        F.col("m." + ts).alias("last_seen"),
        F.col("m.GlobalID").alias("global_id"),
    )


def snapshot_volume(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per snapshot (NULL included): rows, distinct keys, exact repeats and files.

    Rows are first reduced to distinct full rows with their multiplicity (one
    shuffle, map-side combined); the per-snapshot figures come from that.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.groupBy(F.col(ts).alias("ingest_ts")).agg(
        F.sum("__n").alias("rows"),
        F.count_distinct(F.col(key)).alias("features"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeats"),
        F.count_distinct(F.col(FILE)).alias("files"),
    )


def approx_distinct_features(df: DataFrame, key: str = KEY, ts: str = TS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per snapshot; fixed memory per snapshot."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.col(ts).alias("ingest_ts"))
        .agg(F.approx_count_distinct(F.col(key), rsd).cast("double").alias("features_estimate"))
    )


def duplicate_groups(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Keys delivered more than once within one snapshot: copies, variants and files."""
    base = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
    no_file = [c for c in base.columns if c != FILE]
    variants = base.groupBy(*no_file).agg(F.count(F.lit(1)).alias("__n"), F.collect_set(FILE).alias("__files"))
    return (
        variants.groupBy(F.col(ts).alias("ingest_ts"), F.col(key).alias("objectid"))
        .agg(
            F.sum("__n").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.size(F.array_distinct(F.flatten(F.collect_list("__files")))).cast("bigint").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def extra_copies(df: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """All rows of a (snapshot, key) group but the kept one (greatest INGEST_FILE)."""
    base = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
    order = [F.col(c).desc_nulls_last() for c in _tiebreak(base)] + [row_fingerprint(base).desc()]
    w = Window.partitionBy(ts, key).orderBy(*order)
    return base.withColumn("__rn", F.row_number().over(w)).where("__rn > 1").drop("__rn")
