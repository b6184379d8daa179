"""Streaming ingest of the raw zone into a layer's all-text bronze history.

The raw zone is read as a file stream in landing order. Exact repeats are
dropped by the digests of all rows seen, which live in the checkpoint, and the
file sink appends each micro-batch exactly once,
partitioned by ``INGEST_TS``; a restart resumes from the checkpoint without
losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import raw as W
from ..sources.raw import RAW_SCHEMA
from ..spec import LayerSpec

#: Input of one micro-batch, in bytes of files. Every batch opens and saves all of the
#: state's partitions, so their number has to follow the data and not the number of files.
BATCH_BYTES = 256 << 20

RAW_COLUMNS = ["source_file", "layer_name", "fetched_at", "landed_at", "feature"]


def instant(ntz_col: str) -> F.Column:
    """A UTC wall-clock TIMESTAMP_NTZ as a TIMESTAMP instant, independent of the session zone.

    Watermarks and event-time windows need instants.
    """
    from ..functions.casts import ntz_epoch

    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz_epoch(), F.col(ntz_col)))


def wall_clock(instant_col: F.Column) -> F.Column:
    """A TIMESTAMP instant back to its UTC wall clock as TIMESTAMP_NTZ."""
    from ..functions.casts import ntz_epoch

    return F.timestamp_add("MICROSECOND", F.unix_micros(instant_col), ntz_epoch())


def read_files_in_order(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files at ``path``, oldest first.

    A micro-batch takes ``max_files_per_trigger`` files, or without that number as
    many as hold BATCH_BYTES, and one at least.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_files_in_order(spark, RAW_SCHEMA, path, max_files_per_trigger)


def row_digest() -> F.Column:
    """SHA-256 of a raw row; equal rows, and only they, share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS])), 256)


def bronze_rows(raw_stream: DataFrame, spec: LayerSpec) -> DataFrame:
    """Bronze rows of one layer from a raw stream (exact repeats once).

    A page may land at any age, so no watermark bounds the state: it keeps one
    digest for every row of the layer.
    """
    rows = (
        raw_stream.where(F.col("layer_name") == spec.name)
        .withColumn("__digest", row_digest())
        .dropDuplicates(["__digest"])
    )
    props = W.with_properties(W.parse_features(rows))
    return props.select(
        *[F.element_at(F.col("properties"), F.lit(f.name)).alias(f.name) for f in spec.kept_fields()],
        F.col("source_file").alias("INGEST_FILE"),
        W.stamp_to_iso(W.fetch_stamp(F.col("source_file"))).alias("INGEST_TS"),
    )


def start_raw_to_bronze(
    spark: SparkSession,
    source_path: str,
    spec: LayerSpec,
    bronze_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""
    out = bronze_rows(read_raw_stream(spark, source_path, max_files_per_trigger), spec)
    writer = (
        out.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("INGEST_TS")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
