"""Exact duplicates by sorting whole texts.

Spark samples splitters and range-partitions the normalised texts, and each task
sorts its range, spilling to disk where needed. Splitters pass through the driver, so
they are short: the beginning of a text, and its hash to tell texts apart that begin
alike. Equal texts are then neighbours:
a window compares each row's whole text with the one before it and opens a group
where they differ. The row with the smallest id of each group stays.

A text with so many copies that they would crowd one range is first split by the
ids of its copies. There are few such texts, since each holds a fixed share of a
partition's rows; the results of their parts are merged in a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerlake.session import checkpoint_dir

#: A text is split once its copies fill this share of an average partition.
CROWDED_SHARE = 0.25
#: Characters of a text that a splitter may hold.
HEAD = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def crowded_texts(hashes: DataFrame, parts: int) -> DataFrame:
    """The values of ``text_hash`` that would crowd one of ``parts`` ranges, at most parts / CROWDED_SHARE."""
    counts = hashes.groupBy("text_hash").count().checkpoint()
    rows = counts.agg(F.sum("count")).first()[0] or 0
    least = max(1, int(rows * CROWDED_SHARE / parts))
    return counts.filter(F.col("count") > least).select("text_hash")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; case and marks count. NULL texts are empty ones and form a group
    with them. ``keep_id`` is the smallest id of the group and ``kept`` marks its
    row. Of rows that repeat that id one is kept; a row without an id is kept
    only if no row of its group has one. An empty table gives an empty result.
    Other columns are not read, so they may have any name.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    crowded = F.broadcast(crowded_texts(rows, parts).withColumn("crowded", F.lit(True)))
    own_part = F.when(F.col("crowded"), F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(-1)

    sorted_by = ["head", "text_hash", "text", "part"]
    copies = Window.partitionBy(*sorted_by).orderBy(F.col("id").asc_nulls_last())
    group = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = (
        rows.join(crowded, "text_hash", "left")
        .select("id", "text", "text_hash", F.substring("text", 1, HEAD).alias("head"), own_part.alias("part"))
        .repartitionByRange("head", "text_hash", "part")
        .sortWithinPartitions(*sorted_by, F.col("id").asc_nulls_last())
        .select(
            "id",
            "part",
            F.first("id").over(group).alias("keep_id"),
            F.count("*").over(group).alias("group_size"),
            (F.row_number().over(copies) == 1).alias("kept"),
            F.sha2("text", 256).alias("text_sha256"),
        )
        .checkpoint()
    )
    # Of the parts of a text, the one that holds the smallest id names the group.
    parts_of_text = found.filter("part >= 0 AND kept").groupBy("text_sha256")
    merged = parts_of_text.agg(
        F.min(F.struct(F.col("keep_id").isNull(), "keep_id", "part")).alias("first"),
        F.sum("group_size").alias("all_copies"),
    )
    whole = F.col("first").isNull()
    return found.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(whole, F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.coalesce("all_copies", "group_size").alias("group_size"),
        (F.col("kept") & (whole | (F.col("part") == F.col("first.part")))).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, and their number."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
