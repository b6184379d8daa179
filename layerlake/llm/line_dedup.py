"""Removal of repeated runs of lines by a distributed suffix array.

All texts are one long sequence of line ids. Its suffixes are sorted by prefix
doubling: suffixes ranked by their first n lines are ranked by 2n lines by sorting
pairs of ranks. In the sorted order, suffixes that share a prefix are neighbours
(a longest-common-prefix interval). An interval whose common prefix has at least
``min_words`` words is a repeated run; its first copy stays and the lines of the
later ones are deleted. Two ranks identify the interval of a prefix of any length:
the rank of its first 2^k lines and that of its last 2^k lines.

Only what can lie in such a run enters the sort: texts that repeat a whole text
are set aside first, then lines that occur once, then stretches of repeated lines
with too few words.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerlake.llm.documents import share_package
from layerlake.session import broadcast_if_small, checkpoint_dir

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _digest(column: str) -> Column:
    """128 bits that stand for a text: two hashes of 64 bits from different seeds."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(F.lit(1), column).alias("b"))


def _words(column: str) -> Column:
    return F.regexp_count(column, F.lit(WORD))


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines that occur twice or more, in unbroken stretches of ``min_words`` or more words."""
    # a very common line is one key; while the repeated lines are few, no rows are shuffled to it
    repeated = lines.groupBy("line").count().filter("count > 1").select("line")
    repeated = broadcast_if_small(repeated.checkpoint())
    in_text = Window.partitionBy("doc").orderBy("pos")
    numbered = lines.join(repeated, "line", "left_semi").withColumn(
        "stretch", F.col("pos") - F.row_number().over(in_text)
    )
    whole = Window.partitionBy("doc", "stretch")
    return (
        numbered.withColumn("upto", F.sum("words").over(whole.orderBy("pos")))
        .withColumn("total", F.sum("words").over(whole))
        .filter(F.col("total") >= min_words)
        .withColumn("before", F.col("upto") - F.col("words"))
        .withColumn("first", F.min("pos").over(whole))
        .withColumn("last", F.max("pos").over(whole))
    )


def _shortest_runs(stretches: DataFrame, min_words: int) -> DataFrame:
    """(doc, first, last): from every line on, and up to every line, the shortest run with enough words.

    Any longer repeated run is covered by such runs.
    """
    reach = Window.partitionBy("doc", "stretch")
    after = reach.orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    ahead = reach.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    end = F.coalesce(
        F.min("pos").over(after) - 1, F.when(F.col("total") - F.col("before") >= min_words, F.col("last"))
    )
    start = F.coalesce(F.max("pos").over(ahead) + 1, F.when(F.col("upto") >= min_words, F.col("first")))
    return (
        stretches.withColumn("end", end)
        .withColumn("start", start)
        .select("doc", F.inline(F.array(
            F.struct(F.col("pos").alias("first"), F.col("end").cast("int").alias("last")),
            F.struct(F.col("start").cast("int").alias("first"), F.col("pos").alias("last")),
        )))
        .filter("first IS NOT NULL AND last IS NOT NULL")
        .distinct()
    )


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """(doc, pos, rank): the order of the suffixes by ``keys``; equal keys share a rank."""
    order = suffixes.select(*keys).distinct().orderBy(*keys)
    order = order.withColumn("order", F.monotonically_increasing_id()).checkpoint()
    return suffixes.join(order, keys).select("doc", "pos", F.col("order").alias("rank")).checkpoint()


def later_copies(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, first, last): line ranges that repeat an earlier run of ``min_words`` or more words.

    ``lines`` has doc, pos, line (an id of the line's text) and words. Earlier
    means a smaller doc or, inside a text, a smaller pos. Where a run overlaps
    its own first copy, as in a text of one repeated line, that copy stays whole.
    """
    checkpoint_dir(lines.sparkSession)
    stretches = _stretches(lines, min_words).checkpoint()
    runs = _shortest_runs(stretches, min_words).withColumn("size", F.col("last") - F.col("first") + 1)
    runs = runs.withColumn("level", F.floor(F.log2("size")).cast("int")).checkpoint()
    levels = runs.agg(F.max("level")).first()[0]
    ranks = _ranked(stretches.select("doc", "pos", "line"), ["line"])
    named = []
    for level in range(0 if levels is None else levels + 1):
        width = 1 << level
        if level:
            half = ranks.select("doc", (F.col("pos") - width // 2).alias("pos"), F.col("rank").alias("next"))
            ranks = _ranked(ranks.join(half, ["doc", "pos"]), ["rank", "next"])
        head = ranks.select("doc", F.col("pos").alias("first"), F.col("rank").alias("head"))
        tail = ranks.select("doc", (F.col("pos") + width - 1).alias("last"), F.col("rank").alias("tail"))
        named.append(runs.filter(F.col("level") == level).join(head, ["doc", "first"]).join(tail, ["doc", "last"]))
    if not named:
        return runs.select("doc", "first", "last")
    intervals = named[0]
    for more in named[1:]:
        intervals = intervals.union(more)
    intervals = intervals.checkpoint()
    interval = ["size", "head", "tail"]
    copies = intervals.groupBy(*interval).agg(F.min(F.struct("doc", "first")).alias("kept"), F.count("*").alias("n"))
    # a very common run has its copies in one key: they are not shuffled to it while the kept runs are few
    copies = broadcast_if_small(copies.filter("n > 1").checkpoint())
    beyond = F.when(F.col("doc") == F.col("kept.doc"), F.col("kept.first") + F.col("size")).otherwise(F.col("first"))
    return (
        intervals.join(copies, interval)
        .filter(F.struct("doc", "first") > F.col("kept"))
        .select("doc", F.greatest("first", beyond).alias("first"), "last")
        .filter("first <= last")
        .distinct()
    )


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The texts without the line ranges in ``cuts``, and how many lines that removes."""
    rows = []
    for text, cut in zip(texts.to_pylist(), cuts.to_pylist()):
        if cut is None:
            rows.append((None, 0))
            continue
        gone = {line for run in cut for line in range(run["first"], run["last"] + 1)}
        lines = text.split("\n")
        rows.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
    return pa.array(rows, pa.struct({"text": pa.string(), "removed_lines": pa.int32()}))


def remove_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated line runs cut from the text, and ``removed_lines``.

    A text that repeats a whole earlier text loses all its lines, unless it has
    fewer than ``min_words`` words. The first copy is that of the smallest id.
    Rows without an id and NULL or empty texts stay as they are. Rows that
    repeat an id and a text are one document. ``docs`` must not have a column
    named removed_lines or starting with two underscores.
    """
    checkpoint_dir(docs.sparkSession)
    share_package(docs.sparkSession.sparkContext)
    key = F.when(
        F.col(id_col).isNotNull() & (F.length(text_col) > 0),
        F.struct(F.col(id_col).alias("id"), _digest(text_col).alias("digest")),
    )
    keyed = docs.withColumn("__doc", key)
    texts = keyed.filter("__doc IS NOT NULL").select(F.col("__doc").alias("doc"), F.col(text_col).alias("text"))
    firsts = texts.groupBy("doc.digest").agg(F.min("doc.id").alias("id"))
    firsts = firsts.select(F.struct("id", "digest").alias("doc")).checkpoint()
    lines = (
        texts.select("doc", F.posexplode(F.split("text", "\n", -1)).alias("pos", "content"))
        .select("doc", "pos", _digest("content").alias("line"), _words("content").alias("words"))
        .join(firsts, "doc", "left_semi")
        .distinct()
    )
    copies = (
        texts.select("doc", _words("text").alias("words"), F.size(F.split("text", "\n", -1)).alias("lines"))
        .filter(F.col("words") >= min_words)
        .join(firsts, "doc", "left_anti")
        .select("doc", F.lit(0).alias("first"), (F.col("lines") - 1).alias("last"))
        .distinct()
    )
    cuts = later_copies(lines, min_words).union(copies).groupBy(F.col("doc").alias("__doc"))
    cuts = cuts.agg(F.collect_list(F.struct("first", "last")).alias("__cut"))
    is_cut = F.col("__cut").isNotNull()
    without = F.arrow_udf(_without, "text string, removed_lines int")
    return (
        keyed.join(cuts, "__doc", "left")
        .withColumn("__rest", without(F.when(is_cut, F.col(text_col)), F.col("__cut")))
        .withColumn(text_col, F.when(is_cut, F.col("__rest.text")).otherwise(F.col(text_col)))
        .select(*docs.columns, "__rest.removed_lines")
    )


def document_line_dedup(spark, tables_dir: str) -> DataFrame:
    """Every document with the text that remains of it and how many repeated lines it lost."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
