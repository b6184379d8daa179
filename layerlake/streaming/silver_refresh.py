"""Keep a layer's silver table current while bronze snapshots arrive as a stream.

A micro-batch can hold many arrivals. It stages its rows of every snapshot that was the
newest when it arrived, in a folder of its own next to the checkpoint. Silver is then
replaced once for each of these snapshots, in turn, from all staged rows of it. Older
snapshots change nothing. A retried batch rewrites its own folder, so the state after a
restart is exactly the state after the last completed batch, and no row is staged twice.

An old faulty load that is replayed early is the newest for a while. It does not stop
the stream: values that cannot be typed are NULL in silver until a newer snapshot
arrives, and are recorded in a quarantine table. ``require_typed`` fails if the
snapshot that is newest in the end still holds such a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.columns import bronze_schema_ddl, rejected_values
from ..operators.snapshots import current_snapshot
from ..plans.silver import build_silver, silver_attributes
from ..session import path_exists
from ..spec import LayerSpec
from .raw_to_bronze import read_files_in_order

NEWEST_MARKER = "_NEWEST"
_NULL_TS = "\u0000"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_marker(spark: SparkSession, folder: str, newest: str | None) -> None:
    jvm, p, fs = _fs(spark, f"{folder}/{NEWEST_MARKER}")
    out = fs.create(p, True)
    out.write(bytearray((_NULL_TS if newest is None else newest).encode("utf-8")))
    out.close()


def _read_marker(spark: SparkSession, folder: str) -> str | None:
    jvm, p, fs = _fs(spark, f"{folder}/{NEWEST_MARKER}")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    text = reader.readLine()
    reader.close()
    return None if text is None or text == _NULL_TS else text


def _staged(spark: SparkSession, staging_root: str, before: int | None = None) -> dict[str, str | None]:
    """The folder of every completed batch and the newest snapshot that it holds rows of."""
    jvm, root, fs = _fs(spark, staging_root)
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), NEWEST_MARKER)):
            if before is None or int(name.split("=", 1)[1]) < before:
                found[f"{staging_root}/{name}"] = _read_marker(spark, f"{staging_root}/{name}")
    return found


def _age(snapshot: str | None) -> tuple[bool, str]:
    """Snapshots compare as text; one without a time is older than any other."""
    return snapshot is not None, snapshot or ""


def _newest_in_turn(arrivals: list[tuple], before: list[str | None]) -> list[str | None]:
    """The snapshots that were the newest seen when they arrived, oldest first.

    ``arrivals`` are (time, snapshot); those in ``before`` came earlier. Of snapshots
    that arrive at the same time, only the newest counts.
    """
    at: dict = {}
    for time, snapshot in arrivals:
        at[time] = max(at.get(time, snapshot), snapshot, key=_age)
    turns: list = []
    newest = max(map(_age, before), default=_age(None))
    for time in sorted(at):
        if _age(at[time]) >= newest:
            newest = _age(at[time])
            turns.append(at[time])
    return list(dict.fromkeys(turns))


def _read_staged(spark: SparkSession, ddl: str, folders: list[str], snapshot: str | None) -> DataFrame:
    rows = spark.read.schema(ddl).option("recursiveFileLookup", True).parquet(*folders)
    return rows.where(F.col("INGEST_TS").eqNullSafe(F.lit(snapshot)))


def rejected_rows(rows: DataFrame, spec: LayerSpec) -> DataFrame:
    """(INGEST_TS, INGEST_FILE, OBJECTID, column_name, value) of every value that the silver types reject."""
    names = F.array_compact(F.array(*rejected_values(spec)).cast("array<string>"))
    values = F.create_map(*[x for f in spec.silver_fields() for x in (F.lit(f.name), F.col(f"`{f.name}`"))])
    found = rows.select("INGEST_TS", "INGEST_FILE", "OBJECTID", values.alias("row"), F.explode(names).alias("column_name"))
    return found.select("INGEST_TS", "INGEST_FILE", "OBJECTID", "column_name", F.col("row")[F.col("column_name")].alias("value"))


def start_silver_refresh(
    spark: SparkSession,
    source_path: str,
    spec: LayerSpec,
    silver_path: str,
    staging_root: str,
    checkpoint_path: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
    with_spatial_tail: bool = False,
) -> StreamingQuery:
    """Start the refresh; it processes what has arrived and stops (available-now trigger).

    The quarantine table at ``quarantine_path`` has a part for each batch that staged
    rejected values.
    """
    ddl = bronze_schema_ddl(spec)
    stream = read_files_in_order(spark, ddl, source_path, max_files_per_trigger)
    stream = stream.withColumn("__arrived", F.col("_metadata.file_modification_time"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = _staged(s, staging_root, before=batch_id)
        arrivals = [tuple(r) for r in batch.select("__arrived", "INGEST_TS").distinct().collect()]
        turns = _newest_in_turn(arrivals, list(earlier.values()))
        if not turns:
            return  # only older snapshots: staging and silver stay as they are
        folder = f"{staging_root}/batch={batch_id}"
        turn = F.coalesce(*[F.when(F.col("INGEST_TS").eqNullSafe(F.lit(t)), F.lit(n)) for n, t in enumerate(turns)])
        staged = batch.drop("__arrived").withColumn("__turn", turn).where("__turn IS NOT NULL")
        staged.write.mode("overwrite").partitionBy("__turn").parquet(folder)
        rejected = rejected_rows(s.read.schema(ddl).option("recursiveFileLookup", True).parquet(folder), spec).persist()
        if not rejected.isEmpty():
            rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        rejected.unpersist()
        build = build_silver if with_spatial_tail else silver_attributes
        for n, snapshot in enumerate(turns):
            same = [path for path, held in earlier.items() if held == snapshot]
            current = _read_staged(s, ddl, [*same, f"{folder}/__turn={n}"], snapshot)
            build(current, spec, on_error="null").write.mode("overwrite").parquet(silver_path)
        _write_marker(s, folder, turns[-1])

    return (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def require_typed(spark: SparkSession, spec: LayerSpec, staging_root: str) -> None:
    """Raise ValueError if the newest snapshot seen holds a value that the silver types reject."""
    staged = _staged(spark, staging_root)
    if not staged:
        return
    newest = max(staged.values(), key=_age)
    rows = _read_staged(spark, bronze_schema_ddl(spec), [p for p, held in staged.items() if held == newest], newest)
    bad = rejected_rows(current_snapshot(rows), spec).first()
    if bad is not None:
        raise ValueError(f"snapshot {newest}: {bad.column_name} of {bad.OBJECTID} cannot be typed: {bad.value!r}")


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame | None:
    return spark.read.parquet(silver_path) if path_exists(spark, silver_path) else None
