"""Streaming count of landed features per layer and hour of fetch.

Rows arrive in landing order and a page can land days after it was fetched,
so windows are on ``fetched_at`` and never close: no row is late, and every
late page updates its own window.
The stateful aggregate keeps, per (layer, hour, Feature id), the digests of
the distinct raw rows seen; state lives in the checkpoint and is bounded per
key. In update mode each micro-batch emits the keys it changed, which
``foreachBatch`` writes to a log folder per batch id (rewritten on retry), so
the log is exact under restarts. The window counts are read from the log:
the newest entry of each key, summed per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .raw_to_bronze import instant, read_raw_stream, row_digest, wall_clock


def window_state(raw_stream: DataFrame) -> DataFrame:
    """Digests of the rows of each feature and hour; without a watermark, pages of any age count."""
    rows = raw_stream.select(
        "layer_name",
        instant("fetched_at").alias("fetched"),
        F.get_json_object("feature", "$.id").cast("bigint").alias("feature_id"),
        row_digest().alias("digest"),
    )
    return rows.groupBy("layer_name", F.window("fetched", "1 hour").alias("w"), "feature_id").agg(
        F.collect_set("digest").alias("digests")
    )


def start_fetch_windows(
    spark: SparkSession,
    source_path: str,
    log_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    updates = window_state(read_raw_stream(spark, source_path, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("layer_name", wall_clock(F.col("w.start")).alias("window_start"), "feature_id", F.size("digests").alias("rows"))
            .write.mode("overwrite")
            .parquet(f"{log_path}/batch_id={batch_id}")
        )

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_fetch_windows(spark: SparkSession, log_path: str) -> DataFrame:
    """Per layer and fetch hour: distinct raw rows and distinct Feature ids."""
    log = spark.read.schema("layer_name string, window_start timestamp_ntz, feature_id bigint, rows int, batch_id bigint").parquet(log_path)
    latest = log.groupBy("layer_name", "window_start", "feature_id").agg(F.max_by("rows", "batch_id").alias("rows"))
    return latest.groupBy("layer_name", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("features")
    )
