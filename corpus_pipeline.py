"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns token ids. ``run`` applies all of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlake.llm import byte_pairs, decontamination, line_dedup, quality, simhash
from layerlake.session import broadcast_if_small, checkpoint_dir, stored


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that their names cannot clash."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "doc_id"]).alias("row"))


def _without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; rows without an id stay."""
    return docs.join(broadcast_if_small(ids.distinct().checkpoint()), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labelled documents among ``docs``; without any, its
    score is the same for all and none is dropped.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.learn_and_score(_packed(docs), labels, keep=("row",))
    return scored.filter(F.col("score") >= quality.GOOD_FROM).select("doc_id", "row.*").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs of 50 words or more, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(_packed(docs))
    left = cleaned.filter((F.col("removed_lines") == 0) | (F.length(F.trim("text")) > 0))
    row = F.col("row").withField("text", F.col("text"))
    return left.select("doc_id", row.alias("row")).select("doc_id", "row.*").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that repeat an id are one document, of which one row stays.
    """
    groups = simhash.near_duplicates(docs.filter("doc_id IS NOT NULL"))
    kept = _without_ids(docs, groups.filter("doc_id != component_id").select("doc_id"))
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = repeated.checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without_ids(kept, repeated).unionByName(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, benchmark)
    return _without_ids(docs, found.select("doc_id"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): the token ids, and the text decoded from them."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    # in one job with the encoder, the decoder would need more Python workers in memory at the same time
    encoded = stored(byte_pairs.encode(docs, ranks_file))
    decoded = byte_pairs.decode(encoded, ranks_file)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
