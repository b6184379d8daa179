"""Shards of near-equal size that never separate equal texts.

The texts' 64-bit hashes put all documents in one order in which equal texts
are neighbours. Each of 2**18 equal slices of that order is an atomic group. The
smallest capacity that lets the groups be cut into the wanted number of
contiguous shards is found by binary search; a candidate is checked by filling
shard after shard greedily. Only the group sizes reach the driver, at most
2**18 numbers whatever the corpus holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerlake.session import checkpoint_dir

GROUP_BITS = 18
ROW_OVERHEAD = 8
SHARDS = 24


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Start of each shard when each takes all that fits; None if groups are left over.

    ``ends`` holds the running total of the group sizes.
    """
    starts, filled = [0], 0
    while True:
        stop = int(np.searchsorted(ends, filled + capacity, side="right"))
        if stop == len(ends):
            return starts
        if len(starts) == shards or stop == starts[-1]:
            return None
        starts.append(stop)
        filled = int(ends[stop - 1])


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Starts of contiguous shards whose largest size is as small as can be."""
    if not len(sizes):
        return [0]
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = int(max(sizes.max(), -(-int(ends[-1]) // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, low, shards)


def assign_shards(docs: DataFrame, shards: int, group: Column, size: Column) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    ``group`` is a 64-bit hash of what must stay together, ``size`` the bytes
    of a row. One group may exceed a fair share; it then fills a shard alone.
    Fewer groups than shards leave the last shards empty, and an empty table
    gives an empty result. Repeated rows get slots of their own. The result is
    materialised in the checkpoint folder, as slots are numbered from the
    partitions that the rows lie in; no rows are shuffled for that.
    """
    checkpoint_dir(docs.sparkSession)
    slices = docs.withColumn("__slice", F.shiftrightunsigned(group, 64 - GROUP_BITS).cast("int"))
    slices = slices.withColumn("__size", size.cast("long")).checkpoint()
    sizes = (
        slices.groupBy("__slice").agg(F.sum("__size").alias("bytes")).toPandas().sort_values("__slice")
    )
    starts = [int(sizes["__slice"].iloc[i]) for i in minimax_cuts(sizes["bytes"].to_numpy(), shards)[1:]]
    shard = sum(((F.col("__slice") >= s).cast("int") for s in starts), F.lit(0))
    placed = (
        slices.withColumn("shard", shard)
        .drop("__slice", "__size")
        .sortWithinPartitions("shard")
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id holds the partition in its upper 31 bits
    part = F.shiftright("__row", 33)
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy(part.alias("__part"), "shard")
        .agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
        .withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    )
    return (
        placed.withColumn("__part", part)
        .join(runs, ["__part", "shard"])
        .withColumn("slot", F.col("__row") - F.col("__first") + F.col("__before"))
        .drop("__part", "__row", "__first", "__rows", "__before")
    )


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes; equal texts share a shard.

    A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(docs, SHARDS, F.col("text_hash"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
