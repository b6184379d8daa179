"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the text's word shingles. Similar texts get fingerprints that differ in few
bits. Finding all fingerprints within ``max_bits`` of each other takes two steps:

* Cut the 64 bits into ``max_bits + 1`` blocks. Fingerprints within ``max_bits``
  agree in at least one block, so each is filed under the masked bit pattern of
  every block. A pattern with too many fingerprints is refined by cutting its
  remaining bits in the same way, which loses no pair either.
* Inside a pattern, fingerprints are sorted by Gray rank, which puts those with
  many common bits side by side. A tree over that order keeps in each node only
  the bits that all fingerprints below share and that no upper node has yet. A
  search adds up the differences on its way down and drops a whole group once
  they exceed ``max_bits``.

Each task reports a spanning set of links, not all pairs, and the groups are the
connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlake.llm.documents import map_texts, share_package
from layerlake.operators.components import connected_components
from layerlake.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PATTERN_ROWS = 100_000
TASK_ROWS = 200_000
FAN_OUT = 8
SEARCHED_AT_ONCE = 1 << 16
FRONTIER = 1 << 21
LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    bits = np.zeros(64, np.int64)
    for start in range(0, count, SEARCHED_AT_ONCE):
        stop = min(start + SEARCHED_AT_ONCE, count)
        part = words[start : stop + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if count > 1 else [part]
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype=">u8"
        )
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > count).view(">i8")[0])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Positions at which any of the columns starts a new value."""
    differ = np.zeros(len(columns[0]), bool)
    differ[:1] = True
    for column in columns:
        differ[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differ)


class GrayIndex:
    """Trees over fingerprints in Gray order, one tree for each run of equal ``group``.

    A level holds, for each node, its shared bits that no upper node has, the
    mask of these bits, its first child, and the end of the codes below it.
    """

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        self.codes = codes
        trees = changes(group)
        self.root = np.repeat(np.arange(len(trees)), np.diff(np.r_[trees, len(codes)]))
        group = self.root
        value, mask = codes, np.full_like(codes, ~np.uint64(0))
        children, end = None, np.arange(1, len(codes) + 1)
        self.levels = []
        while True:
            self.levels.append([value, mask, children, end])
            if len(value) == len(trees):
                break
            starts = changes(group)
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            first = np.flatnonzero(place % FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(value & mask, first)
            zeros = np.bitwise_and.reduceat(~value & mask, first)
            children = np.r_[first, len(group)]
            value, mask, group, end = ones, ones | zeros, group[first], end[children[1:] - 1]
        for lower, upper in zip(self.levels, self.levels[1:]):
            lower[1] = lower[1] & ~np.repeat(upper[1], np.diff(upper[2]))

    def near(self, start: int, stop: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i, j), start <= i < stop and i < j, of one tree within ``max_bits``."""
        query = np.arange(start, stop)
        node, apart = self.root[query], np.zeros(stop - start, np.int64)
        for value, mask, children, end in reversed(self.levels):
            apart = apart + np.bitwise_count((self.codes[query] ^ value[node]) & mask[node])
            kept = (apart <= max_bits) & (end[node] > query + 1)
            query, node, apart = query[kept], node[kept], apart[kept]
            if children is None:
                yield query, node
            elif len(query) > FRONTIER // FAN_OUT and stop - start > 1:
                middle = (start + stop) // 2
                yield from self.near(start, middle, max_bits)
                yield from self.near(middle, stop, max_bits)
                return
            else:
                count = children[node + 1] - children[node]
                shift = children[node] - np.cumsum(count) + count
                query, apart = np.repeat(query, count), np.repeat(apart, count)
                node = np.repeat(shift, count) + np.arange(len(query))

    def smallest_linked(self, max_bits: int) -> np.ndarray:
        """For each code the position of the first code that it is linked to, directly or not."""
        label = np.arange(len(self.codes))
        for start in range(0, len(self.codes), SEARCHED_AT_ONCE):
            for a, b in self.near(start, min(start + SEARCHED_AT_ONCE, len(self.codes)), max_bits):
                while len(a):
                    x, y = label[a], label[b]
                    open_ = x != y
                    a, b, x, y = a[open_], b[open_], x[open_], y[open_]
                    np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                    while (label[label] != label).any():
                        label = label[label]
        return label


def _refined(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` runs of its free bits added in turn."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    masks = [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _patterns(points: DataFrame, max_bits: int) -> DataFrame:
    """``points`` repeated for the masked bit patterns that they are filed under."""
    parts = max_bits + 1
    masks = _refined(0, parts)
    filed = points.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    while True:
        filed = filed.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        crowded = filed.groupBy("mask", "pattern").count().filter(F.col("count") > PATTERN_ROWS)
        crowded = crowded.checkpoint()
        if crowded.isEmpty():
            return filed
        finer = {m: _refined(m % (1 << 64), parts) for m in masks}
        masks = [m for group in finer.values() for m in group]
        split = F.create_map(*(F.lit(x) for pair in finer.items() for x in pair))
        filed = filed.join(crowded, ["mask", "pattern"], "left").withColumn(
            "mask", F.explode(F.when(F.col("count").isNull(), F.array("mask")).otherwise(split[F.col("mask")]))
        ).drop("pattern", "count")
        masks += list(finer)


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): ids of fingerprints that differ in at most ``max_bits`` bits.

    ``points`` has the columns code and id, each code once. The links are a
    spanning set: whatever is within ``max_bits`` is connected by them, but not
    every pair has a row of its own.
    """
    share_package(points.sparkSession.sparkContext)
    id_type = points.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            """Search all groups but the last, which may go on in the next batch."""
            nonlocal waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            mask, pattern, code = (table[c].to_numpy() for c in ("mask", "pattern", "code"))
            starts = changes(mask, pattern)
            stop = table.num_rows if last else int(starts[-1])
            waiting = table.slice(stop).to_batches()
            if stop:
                group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(code)]))
                first = GrayIndex(code[:stop].view(np.uint64), group[:stop]).smallest_linked(max_bits)
                linked = np.flatnonzero(first != np.arange(stop))
                ids = table["id"]
                found = pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(first[linked]))})
                yield from found.to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= TASK_ROWS:
                yield from links(last=False)
        if waiting:
            yield from links(last=True)

    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return (
        _patterns(points, max_bits)
        .select("mask", "pattern", "code", "id")
        .repartition("mask", "pattern")
        .withColumn("rank", rank)
        .sortWithinPartitions("mask", "pattern", "rank")
        .drop("rank")
        .mapInArrow(search, f"a {id_type}, b {id_type}")
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, code, component_id) of every document.

    ``code`` is the fingerprint as a signed integer, ``component_id`` the
    smallest id that the document reaches over links of at most ``max_bits``
    differing bits. NULL, empty and blank texts have fingerprint 0 and are
    linked like any other. A row without an id gets the group of its text but
    never names it. Rows that repeat an id are kept as they are.
    """
    checkpoint_dir(docs.sparkSession)
    codes = map_texts(
        docs, lambda: lambda text: (fingerprint(text, shingle_words),), {"code": pa.int64()}, id_col, text_col
    ).checkpoint()
    points = codes.groupBy("code").agg(F.min(id_col).alias("id")).checkpoint()
    groups = connected_components(near_links(points.filter("id IS NOT NULL"), max_bits))
    named = points.join(groups, points["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id")
    )
    return codes.join(named, "code").select(id_col, "code", "component_id")


def document_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
