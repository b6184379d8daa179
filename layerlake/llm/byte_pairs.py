"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces, and each piece is encoded on its own by a fold of
Spark's higher-order functions, which starts from single bytes and joins neighbours
in the order of the vocabulary's ranks. The task that splits the text looks up which
parts of a piece are in the vocabulary; the fold decides which of them become tokens.
It holds a piece as one number, with a bit for every place where a token starts.

That number has room for LONG_PIECE bytes, and the parts grow with the square of a
piece's length. Longer pieces, such as a gene sequence or a text without spaces, are
merged by a heap of the same merges instead, in the task that splits the text.

Pieces that are frequent in a sample of the documents are folded once and looked
up afterwards; all others are folded where they occur. The sample only decides
how much is looked up, never a result.
"""

from __future__ import annotations

import base64
import heapq
import os
import pickle
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from layerlake.llm.documents import map_text_batches, map_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SAMPLED_DOCUMENTS = 20_000
LONG_PIECE = 62
#: The bits of the places inside a part, by 64 times its start plus its end.
INSIDE = np.array([(1 << stop) - (2 << start) if start < stop else 0 for start in range(64) for stop in range(64)])


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every vocabulary entry, from lines of base64 text and number."""
    with open(path, "rb") as f:
        return _ranks(f.read())


def _ranks(ranks_file_text: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file_text.splitlines())}


def beginnings(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All beginnings of vocabulary entries, and the rank of each that is an entry itself, else -1.

    Beginnings are numbered from 1, shorter ones first; 0 is the empty one. Each is
    given by the number of the one that is a byte shorter times 256 plus its last
    byte, in ascending order, so that it can be searched for.
    """
    sizes = np.array([len(piece) for piece in ranks])
    codes, firsts = np.frombuffer(b"".join(ranks), np.uint8), np.cumsum(sizes) - sizes
    number, steps, count = np.zeros(len(sizes), np.int64), [], 0
    for i in range(sizes.max()):
        longer = np.flatnonzero(sizes > i)
        new, places = np.unique(number[longer] * 256 + codes[firsts[longer] + i], return_inverse=True)
        number[longer] = count + 1 + places
        count += len(new)
        steps.append(new)
    rank_of = np.full(count + 1, -1)
    rank_of[number] = list(ranks.values())
    return np.concatenate(steps), rank_of


def parts_by_rank(pieces: list[bytes], steps: np.ndarray, rank_of: np.ndarray) -> pa.ListArray:
    """The parts of every byte text that are in the vocabulary, by rank and then from the left.

    Each part is given by the places inside it, where no token starts once it is one.
    ``steps`` and ``rank_of`` are the ``beginnings`` of the vocabulary.
    """
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    codes = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    start = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = sizes[owner] - start
    at, number, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), [np.zeros(0, np.int64)]
    for size in range(1, LONG_PIECE + 1):
        wanted = number * 256 + codes[at + size - 1]
        places = np.searchsorted(steps, wanted)
        known = steps[np.minimum(places, len(steps) - 1)] == wanted
        at, number = at[known], places[known] + 1
        rank = rank_of[number]
        if size > 1:
            own, rank = at[rank >= 0], rank[rank >= 0]
            found.append(owner[own] << 36 | rank << 12 | start[own] << 6 | start[own] + size)
        longer = left[at] > size
        at, number = at[longer], number[longer]
        if not len(at):
            break
    parts = np.sort(np.concatenate(found))
    ends = np.searchsorted(parts, np.arange(len(pieces) + 1) << 36)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(INSIDE[parts & 4095]))


def merge_bytes(parts: Column) -> Column:
    """Where the tokens of every byte text in an array start, as the bits of a number.

    ``parts`` holds what ``parts_by_rank`` gives for each text. At first a token
    starts at every byte; a part becomes a token if it spans exactly two of them.
    """

    def apply(starts: Column, inside: Column) -> Column:
        span = F.shiftleft(inside, 1).bitwiseOR(F.shiftright(inside, 1)).bitwiseOR(inside)
        spans_two = (F.bit_count(starts.bitwiseAND(inside)) == 1) & (F.bit_count(starts.bitwiseAND(span)) == 3)
        return F.when(spans_two, starts.bitwiseAND(F.bitwise_not(inside))).otherwise(starts)

    return F.transform(parts, lambda merges: F.aggregate(merges, F.lit(-1).cast("long"), apply))


def tokens_at(piece: bytes, starts: int, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of a byte text whose tokens start at the given bits."""
    places = [i for i in range(len(piece)) if starts >> i & 1]
    return [ranks[piece[start:stop]] for start, stop in zip(places, [*places[1:], len(piece)])]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one byte text: the lowest rank merges first, from the left."""
    size = len(piece)
    end = list(range(1, size + 1))  # of the token that starts here; 0 once it is part of another
    before = list(range(-1, size - 1))
    merges = [(ranks[p], i, i + 2) for i in range(size - 1) if (p := piece[i : i + 2]) in ranks]
    heapq.heapify(merges)
    while merges:
        _, start, stop = heapq.heappop(merges)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of the two was merged with another neighbour
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(piece[start : end[stop]])) is not None:
                heapq.heappush(merges, (rank, start, end[stop]))
        if start and (rank := ranks.get(piece[before[start] : stop])) is not None:
            heapq.heappush(merges, (rank, before[start], stop))
    return [ranks[piece[start:stop]] for start, stop in enumerate(end) if stop]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class Vocabulary:
    """What tasks look pieces up in.

    It travels packed, and only a task that looks something up unpacks it: as Python
    objects it takes many times the memory.
    """

    def __init__(self, ranks_file_text: bytes, frequent: list[bytes]):
        self.ranks_file_text = ranks_file_text
        self.frequent = frequent

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return _ranks(self.ranks_file_text)

    @cached_property
    def beginnings(self) -> tuple[np.ndarray, np.ndarray]:
        return beginnings(self.ranks)

    @cached_property
    def known(self) -> dict[str, bytes]:
        """Packed token ids of the entries that are text and of the frequent pieces."""
        known = {piece.decode(): _packed([rank]) for piece, rank in self.ranks.items() if _is_text(piece)}
        while self.frequent:  # what is unpacked need not stay in memory twice
            known.update(pickle.loads(self.frequent.pop()))
        return known


def frequent_pieces(docs: DataFrame, ranks_file_text: bytes, text_col: str = "text") -> list[bytes]:
    """Token ids of the pieces that occur in two or more of about 20,000 sampled documents.

    Each item is a pickled dictionary from some of the pieces to their packed ids.
    """
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    sampled = docs.select(F.lit(0).alias("id"), text_col).sample(share, seed=0)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks_file_text, []))

    def start():
        ranks = shared.value.ranks

        def unknown(text: str) -> tuple[list[str]]:
            pieces = {piece: piece.encode() for piece in SPLIT.findall(text)}
            return ([p for p, code in pieces.items() if len(code) <= LONG_PIECE and code not in ranks],)

        return unknown

    def find_parts(batches):
        for batch in batches:
            parts = parts_by_rank([p.encode() for p in batch["piece"].to_pylist()], *shared.value.beginnings)
            columns = [pa.ListArray.from_arrays([0, len(parts)], values) for values in (batch["piece"], parts)]
            yield pa.RecordBatch.from_arrays(columns, names=["pieces", "parts"])

    def pack(batches):
        for batch in batches:
            rows = zip(batch["pieces"].to_pylist(), batch["starts"].to_pylist())
            packed = [
                pickle.dumps({p: _packed(tokens_at(p.encode(), at, shared.value.ranks)) for p, at in zip(*row)})
                for row in rows
            ]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["packed"])

    pieces = map_texts(sampled, start, {"pieces": pa.list_(pa.string())}, "id", text_col)
    counted = pieces.select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    found = counted.filter("count > 1").select("piece").mapInArrow(find_parts, "pieces array<string>, parts array<array<long>>")
    folded = found.select("pieces", merge_bytes(F.col("parts")).alias("starts"))
    return [bytes(row.packed) for row in folded.mapInArrow(pack, "packed binary").collect()]


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text.

    A NULL or empty text has no ids; repeated rows are encoded each. Special
    tokens are never produced: their strings are ordinary text.
    """
    with open(ranks_file, "rb") as f:
        ranks_file_text = f.read()
    vocabulary = Vocabulary(ranks_file_text, frequent_pieces(docs, ranks_file_text, text_col))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up():
        """Ids of the known pieces; -1, -2, ... stand for the text's other pieces."""
        known, ranks = shared.value.known, shared.value.ranks

        def ids_of(text: str) -> tuple[bytes, list[bytes]]:
            pieces = SPLIT.findall(text)
            found = list(map(known.get, pieces))
            others: dict[bytes, bytes] = {}
            for i, ids in enumerate(found):
                if ids is None and len(code := pieces[i].encode()) > LONG_PIECE:
                    found[i] = _packed(merge_long(code, ranks))
                elif ids is None:
                    found[i] = others.get(code) or others.setdefault(code, _packed([-1 - len(others)]))
            return b"".join(found), list(others)

        def columns_of(texts: list[str]) -> list[pa.Array]:
            ids, others = zip(*map(ids_of, texts)) if texts else ((), ())
            listed = pa.array(others, pa.list_(pa.binary()))
            parts = parts_by_rank([piece for row in others for piece in row], *shared.value.beginnings)
            return [pa.array(ids, pa.binary()), listed, pa.ListArray.from_arrays(listed.offsets, parts)]

        return columns_of

    def fill_in(batches):
        """Put the merged ids in the places that were kept for them."""
        for batch in batches:
            ranks = shared.value.ranks
            rows = [
                _filled(np.frombuffer(ids, np.int32), [tokens_at(*other, ranks) for other in zip(others, starts)])
                for ids, others, starts in zip(*(batch[c].to_pylist() for c in ("ids", "others", "starts")))
            ]
            columns = [batch.column(0), pa.array(rows, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "ids"])

    fields = {"ids": pa.binary(), "others": pa.list_(pa.binary()), "parts": pa.list_(pa.list_(pa.int64()))}
    looked_up = map_text_batches(docs, look_up, fields, id_col, text_col)
    merged = looked_up.withColumn("starts", merge_bytes(F.col("parts"))).drop("parts")
    schema = StructType([merged.schema[0], StructField("ids", ArrayType(IntegerType()))])
    return merged.mapInArrow(fill_in, schema)


def _is_text(piece: bytes) -> bool:
    try:
        return bool(piece.decode())
    except UnicodeDecodeError:
        return False


def _filled(ids: np.ndarray, merged: list[list[int]]) -> np.ndarray:
    if not merged:
        return ids
    places = np.flatnonzero(ids < 0)
    sizes = np.ones(len(ids), np.int64)
    sizes[places] = [len(merged[-1 - i]) for i in ids[places]]
    full, starts = np.repeat(ids, sizes), np.cumsum(sizes) - sizes
    for start, i in zip(starts[places], ids[places]):
        full[start : start + len(merged[-1 - i])] = merged[-1 - i]
    return full


@lru_cache(2)
def _pieces_by_rank(ranks_file_text: bytes) -> pa.Array:
    pieces = {rank: piece for piece, rank in _ranks(ranks_file_text).items()}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the concatenated bytes of its token ids.

    NULL or no ids give no bytes; an id outside the vocabulary fails the job.
    """
    with open(ranks_file, "rb") as f:
        table = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def join_pieces(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        pieces = _pieces_by_rank(table.value).take(pa.array(ids.flatten().to_numpy()))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"")

    return encoded.withColumn("decoded", join_pieces(ids_col))


def document_token_ids(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    decoded = decode(encode(docs, ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
