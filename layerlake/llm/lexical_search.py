"""Ranked lexical search: the best documents for each query, without scoring every one.

``build_index`` writes the corpus as blocks of a few thousand documents. A block
is one row that holds the posting list of each of its terms: the documents that
hold the term, and how often. ``search`` ranks all documents for each query:

* Each posting list gets a sparse table that names the posting with the greatest
  impact in any range of documents in constant time.
* The search goes through intervals of a block's documents, best first. The sum
  of the greatest impacts of the query's terms bounds every score in an interval.
  An interval is split at the document with the greatest single impact, which is
  scored; short intervals are scored as a whole. Once the best bound is below the
  last of the best scores so far, the rest of the block is passed over.

Each task keeps the best documents over all its blocks, and the last step merges
these lists, which are as short as the answer.
"""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.window import Window

from layerlake.llm.documents import new_table, one_row_batches, share_package, use_small_batches
from layerlake.session import checkpoint_dir

BEST = 50
#: A block is closed at this many documents or words, whichever comes first.
BLOCK_DOCUMENTS, BLOCK_WORDS = 8192, 2_000_000
#: Blocks in one file of the index. A block takes up to 20 MB, and Spark holds a file's blocks together.
BLOCKS_IN_FILE = 4
#: Intervals of at most this many documents are scored as a whole.
SHORT_INTERVAL = 512
#: Terms of all queries that are searched in one pass over the index.
TERMS_AT_ONCE = 1_000_000
#: Letters A-Z become lower-case, all other ASCII characters but a-z and 0-9 separate terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; NULL has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Block:
    """Documents to be indexed together. Each word is kept as the number of its term, in four bytes."""

    def __init__(self):
        self.ids: list[pa.Array] = []
        self.lengths: list[int] = []
        self.words = array("i")
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__

    def add(self, id: pa.Array, found: list[bytes]) -> None:
        self.ids.append(id)
        self.lengths.append(len(found))
        self.words.extend(map(self.terms.__getitem__, found))

    def full_with(self, found: list[bytes]) -> bool:
        return len(self.ids) == BLOCK_DOCUMENTS or bool(self.ids) and len(self.words) + len(found) > BLOCK_WORDS

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        """One row with the posting lists of the documents, which are numbered by ascending id."""
        id_column = pa.concat_arrays(self.ids)
        order = pc.sort_indices(id_column).to_numpy()
        lengths = np.array(self.lengths, np.int64)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        key = np.frombuffer(self.words, np.int32).astype(np.int64) << 32 | np.repeat(number, lengths)
        key, times = np.unique(key, return_counts=True)
        terms = pa.array(list(self.terms), pa.binary())
        size = np.bincount(key >> 32, minlength=len(terms))
        columns = [id_column.take(pa.array(order)), lengths[order], terms, size, key & 0xFFFFFFFF, times]
        arrays = [pa.array(c, f.type.value_type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, schema)]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in arrays], schema=schema
        )


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all whole texts to ``path`` and return it, one row per block.

    Documents without a term are left out, as no query finds them. Rows without
    an id and rows that repeat one are indexed like any other.
    """
    share_package(docs.sparkSession.sparkContext)
    use_small_batches(docs.sparkSession)
    schema = pa.schema(
        [
            ("ids", pa.list_(to_arrow_type(docs.schema[id_col].dataType))),
            ("lengths", pa.list_(pa.int64())),
            ("terms", pa.list_(pa.binary())),
            ("documents_with", pa.list_(pa.int32())),
            ("documents", pa.list_(pa.int32())),
            ("times", pa.list_(pa.int32())),
        ]
    )

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for batch in batches:
            ids = batch.column(0).take(pa.array(range(batch.num_rows)))  # a copy, which does not hold the texts
            for row, text in enumerate(batch.column(1)):
                found = terms_of(text.as_py())
                if not found:
                    continue
                if block.full_with(found):
                    yield block.row(schema)
                    block = Block()
                block.add(ids.slice(row, 1), found)
        if block.ids:
            yield block.row(schema)

    blocks = docs.select(id_col, text_col).mapInArrow(invert, from_arrow_schema(schema))
    blocks.write.option("maxRecordsPerFile", BLOCKS_IN_FILE).parquet(path)
    return docs.sparkSession.read.parquet(path)


def term_weights(index: DataFrame, queries: DataFrame) -> tuple[DataFrame, int, int]:
    """(query id, term, weight) of every query term in the index; then the number of documents and of terms.

    Rows that repeat a query's id are one query with the terms of all.
    """
    total = index.agg(
        F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    ).first()
    documents, words = (total[0] or 0), (total[1] or 0)
    wanted = queries.select("term").distinct()
    held = index.select(F.explode(F.arrays_zip("terms", "documents_with")).alias("t")).select("t.*")
    held = held.join(wanted, held["terms"] == wanted["term"], "left_semi")
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.sum("documents_with") + 1)))
    weights = held.groupBy(F.col("terms").alias("term")).agg(weight.alias("weight"))
    return queries.join(weights, "term"), documents, words


class ImpactTables:
    """Posting lists of one block with their impacts and range-maximum tables.

    The lists lie one after the other; ``key`` is term * SPAN + document, in
    ascending order. ``best[j, i]`` is the posting with the greatest impact of
    the 2**j that begin at i. A range that is asked for lies within one list.
    """

    SPAN = 1 << 32

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray):
        self.key, self.document, self.impact = term * self.SPAN + document, document, impact
        levels = int(np.bincount(term).max(initial=1)).bit_length()
        self.best = np.tile(np.arange(len(term), dtype=np.int32), (levels, 1))
        for j in range(1, levels):
            step = 1 << j - 1
            a, b = self.best[j - 1, :-step], self.best[j - 1, step:]
            self.best[j, :-step] = np.where(impact[a] >= impact[b], a, b)

    def places(self, terms: np.ndarray, document: int) -> np.ndarray:
        """For each term the first posting whose document is not before this one."""
        return np.searchsorted(self.key, terms * self.SPAN + document)

    def greatest(self, start: np.ndarray, stop: np.ndarray) -> tuple[int, int]:
        """The sum of the greatest impacts of these ranges, and the document of the greatest of all."""
        held = stop > start
        start, stop = start[held], stop[held]
        if not len(start):
            return 0, -1
        level = np.frexp(stop - start)[1] - 1
        a, b = self.best[level, start], self.best[level, stop - (1 << level)]
        top = np.where(self.impact[a] >= self.impact[b], a, b)
        values = self.impact[top]
        return int(values.sum()), int(self.document[top[values.argmax()]])

    def scores(self, start: np.ndarray, stop: np.ndarray, first: int, documents: int) -> np.ndarray:
        """The scores of ``documents`` documents from ``first``, from the postings of these ranges."""
        count = stop - start
        rows = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        total = np.zeros(documents, np.int64)
        np.add.at(total, self.document[rows] - first, self.impact[rows])
        return total


def search_block(tables: ImpactTables, terms: np.ndarray, ids: list, best: list[tuple], k: int) -> None:
    """Bring ``best``, a heap of (score, reversed id) with at most ``k`` entries, up to date with a block."""

    def offer(document: int, score: int) -> None:
        entry = (score, Reversed(ids[document]))
        if len(best) < k:
            heapq.heappush(best, entry)
        elif entry > best[0]:
            heapq.heapreplace(best, entry)

    def open_interval(low: int, high: int, start: np.ndarray, stop: np.ndarray) -> None:
        bound, middle = tables.greatest(start, stop)
        if bound:
            heapq.heappush(waiting, (-bound, low, high, middle, start, stop))

    waiting: list[tuple] = []
    open_interval(0, len(ids), tables.places(terms, 0), tables.places(terms, len(ids)))
    while waiting:
        bound, low, high, middle, start, stop = heapq.heappop(waiting)
        # ids ascend in a block, so no document of the interval comes before its first in a tie
        if len(best) == k and (-bound, Reversed(ids[low])) <= best[0]:
            if -bound < best[0][0]:
                return
            continue
        if high - low <= SHORT_INTERVAL:
            found = tables.scores(start, stop, low, high - low)
            least = best[0][0] if len(best) == k else 1
            for document in np.flatnonzero(found >= max(least, 1)):
                offer(low + int(document), int(found[document]))
            continue
        before = tables.places(terms, middle)
        after = tables.places(terms, middle + 1)
        offer(middle, int(tables.scores(before, after, middle, 1)[0]))
        open_interval(low, middle, start, before)
        open_interval(middle + 1, high, after, stop)


class Reversed:
    """An id that counts as greater the smaller it is; a missing id is the least."""

    __slots__ = ("id",)

    def __init__(self, id):
        self.id = id

    def __eq__(self, other):
        return self.id == other.id

    def __lt__(self, other):
        return other.id is not None and (self.id is None or self.id > other.id)

    def __le__(self, other):
        return self == other or self < other


def _query_groups(weights: DataFrame) -> Iterator[list[tuple]]:
    """(query id, terms, weights) of all queries, in lists of about TERMS_AT_ONCE terms."""
    group, size = [], 0
    whole = weights.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("t"))
    for row in whole.toLocalIterator():
        group.append((row.query, [bytes(t.term) for t in row.t], np.array([t.weight for t in row.t], np.int64)))
        size += len(row.t)
        if size >= TERMS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(
    index: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(id of the query, rank, doc_id, score): the ``k`` best documents of each query, from rank 1.

    A document scores the sum of weight * saturation over the query's distinct
    terms, in whole numbers; rare terms weigh more, and long documents need more
    occurrences. Only scores above 0 count, and the smaller doc_id goes first in
    a tie. Queries without a term that any document holds, and empty tables,
    give no rows; so does a query without an id. Queries are searched against the
    index in groups, so their number is not bounded by the driver's memory.
    """
    spark = index.sparkSession
    checkpoint_dir(spark)
    share_package(spark.sparkContext)
    split = F.udf(lambda text: list(set(terms_of(text))), "array<binary>")
    terms = queries.filter(F.col(id_col).isNotNull())
    terms = terms.select(F.col(id_col).alias("query"), F.explode(split(text_col)).alias("term")).distinct()
    weights, documents, words = term_weights(index, terms.checkpoint())
    schema = pa.schema(
        [
            ("query", to_arrow_type(queries.schema[id_col].dataType)),
            ("doc_id", to_arrow_type(index.schema["ids"].dataType.elementType)),
            ("score", pa.int64()),
        ]
    )

    def ranked(group: list[tuple]) -> DataFrame:
        shared = spark.sparkContext.broadcast(group)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            number: dict[bytes, int] = {}
            in_query = [
                np.array([number.setdefault(t, len(number)) for t in terms], np.int64) for _, terms, _ in asked
            ]
            weight = np.zeros(len(number), np.int64)
            for own, (_, _, weights) in zip(in_query, asked):
                weight[own] = weights
            vocabulary = pa.array(list(number), pa.binary())
            best: list[list[tuple]] = [[] for _ in asked]
            for batch in batches:
                for row in range(batch.num_rows):
                    ids, lengths, terms, held, document, times = (c[row].values for c in batch.columns)
                    held, document, times, lengths = (c.to_numpy() for c in (held, document, times, lengths))
                    term = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy()
                    term = np.repeat(term, held)
                    wanted = np.flatnonzero(term >= 0)
                    wanted = wanted[np.lexsort((document[wanted], term[wanted]))]
                    term, document, times = (c[wanted].astype(np.int64) for c in (term, document, times))
                    size = 50 + 50 * lengths * documents // words
                    impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * size[document]))
                    tables = ImpactTables(term, document, impact)
                    ids = ids.to_pylist()
                    for own, found in zip(in_query, best):
                        search_block(tables, own, ids, found, k)
            rows = [(q, e[1].id, e[0]) for (q, _, _), found in zip(asked, best) for e in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema
            )

        with one_row_batches(spark):
            return index.mapInArrow(run, from_arrow_schema(schema)).checkpoint()

    found = [ranked(group) for group in _query_groups(weights)]
    result = found[0] if found else spark.createDataFrame([], from_arrow_schema(schema))
    for more in found[1:]:
        result = result.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (
        result.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(F.col("query").alias(id_col), "rank", "doc_id", "score")
    )


def benchmark_search(spark, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_table(spark, "index"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
