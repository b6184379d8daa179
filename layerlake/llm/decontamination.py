"""Documents that contain benchmark items, found by greedy string tiling.

Items and documents are compared as lower-case words. A document that shares
five-word seeds with an item is tiled: a running Karp-Rabin hash finds the longest
match between words of both that are not marked yet, marks it, and goes on with
shorter ones down to five words. The tiles may come in any order, so an item is
recognised when its passages were moved about. A document is contaminated if the
tiles cover at least 80 percent of the item's words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlake.llm.documents import map_texts

SEED_WORDS = 5
COVERAGE = 0.8
BLOCK_WORDS = 2_000_000
WORD = re.compile(r"\w+")
BASE, PRIME = 1_000_003, (1 << 61) - 1


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def running_hashes(words: list[str], length: int, starts: list[int]) -> Iterator[tuple[int, int]]:
    """(start, hash) of the windows of ``length`` words at the ascending ``starts``."""
    drop, value, at = pow(BASE, length, PRIME), 0, None
    for start in starts:
        if at is None or start >= at + length:
            value, at = 0, start
            for word in words[start : start + length]:
                value = (value * BASE + hash(word)) % PRIME
        while at < start:
            value = (value * BASE + hash(words[at + length]) - drop * hash(words[at])) % PRIME
            at += 1
        yield start, value


def unmarked(marks: bytearray, starts: list[int], length: int) -> list[int]:
    """The starts whose window lies inside the text and has no marked word."""
    return [s for s in starts if s + length <= len(marks) and not any(marks[s : s + length])]


def tile(item: list[str], text: list[str], starts: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches as (start in item, start in text, words).

    ``starts`` are the places in the text where a seed of the item begins, in
    ascending order; every match of ``shortest`` words or more begins at one.
    """
    in_item, in_text = bytearray(len(item)), bytearray(len(text))
    run = longest = 1
    for before, start in zip(starts, starts[1:]):
        run = run + 1 if start == before + 1 else 1
        longest = max(longest, run)
    tiles = []
    for length in range(min(len(item), longest + shortest - 1), shortest - 1, -1):
        windows = defaultdict(list)
        for start, value in running_hashes(item, length, unmarked(in_item, range(len(item)), length)):
            windows[value].append(start)
        if not windows:
            continue
        for start, value in running_hashes(text, length, unmarked(in_text, starts, length)):
            for own in windows.get(value, ()):
                if (
                    not any(in_item[own : own + length])
                    and not any(in_text[start : start + length])
                    and item[own : own + length] == text[start : start + length]
                ):
                    in_item[own : own + length] = in_text[start : start + length] = b"\x01" * length
                    tiles.append((own, start, length))
    return tiles


class SeedIndex:
    """Where each seed of the benchmark items occurs; shorter items are one seed."""

    def __init__(self, items: list[tuple[object, list[str]]]):
        self.items = items
        self.seeds: dict[int, dict[tuple, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, words) in enumerate(items):
            length = min(SEED_WORDS, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                self.seeds[length][tuple(words[start : start + length])].append((number, start))

    def contained(self, text: str) -> Iterator[tuple[object, float, int]]:
        """(item id, coverage, tiles) of every item that the text covers to 80 percent or more."""
        words = words_of(text)
        for length, seeds in self.seeds.items():
            found: dict[int, list[int]] = defaultdict(list)
            reached: dict[int, set[int]] = defaultdict(set)
            for start, window in enumerate(zip(*(words[i:] for i in range(length)))):
                if window in seeds:
                    for number, own in seeds[window]:
                        if not found[number] or found[number][-1] != start:
                            found[number].append(start)
                        reached[number].update(range(own, own + length))
            for number, starts in found.items():
                item_id, item = self.items[number]
                if len(reached[number]) >= COVERAGE * len(item):
                    tiles = tile(item, words, starts, length)
                    covered = sum(size for _, _, size in tiles) / len(item)
                    if covered >= COVERAGE:
                        yield item_id, covered, len(tiles)


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    """The items as (id, words) in blocks of about two million words, whatever their number."""
    block, size = [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        words = words_of(row[1] or "")
        block.append((row[0], words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """(id, item_id, coverage, tiles): one row for each document and item that it contains.

    Items without words, and NULL or empty texts on either side, match nothing.
    Repeated rows of either table are reported each. The documents are read once
    for every two million benchmark words; they are not shuffled.
    """
    context = docs.sparkSession.sparkContext
    item_type = {"bigint": pa.int64(), "int": pa.int32()}.get(dict(benchmark.dtypes)[item_col], pa.string())
    match = pa.struct([(item_col, item_type), ("coverage", pa.float64()), ("tiles", pa.int32())])
    found = None
    for block in item_blocks(benchmark, item_col, "text"):
        shared = context.broadcast(block)

        def start(shared=shared):
            index = SeedIndex(shared.value)
            names = (item_col, "coverage", "tiles")
            return lambda text: ([dict(zip(names, m)) for m in index.contained(text)],)

        matches = map_texts(docs, start, {"matches": pa.list_(match)}, id_col, text_col)
        matches = matches.select(id_col, F.inline("matches"))
        found = matches if found is None else found.union(matches)
    return found


def document_contamination(spark, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
