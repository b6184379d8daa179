"""Token counts of whole texts, with a shortcut for words that are one token.

A byte-level BPE tokenizer splits a text into pieces (words with their leading
space, numbers, punctuation) and merges each piece on its own. For most pieces
of ordinary text the merges end in a single vocabulary entry. Which strings do
so is settled once per vocabulary, by running the merges over every entry; a
piece in that set counts one token, and only the other pieces are merged.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerlake.llm.documents import map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
OVER_LIMIT = 512

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Characters outside these blocks may be letters in one Unicode version and
#: unassigned in another, so texts that hold them are split by the tokenizer itself.
UNSETTLED = re.compile(
    "[^\x00-ԯ‐-⁤₠-₿ぁ-ゖァ-ヺ一-龥가-힣]"
)
MERGED_PIECES_KEPT = 1 << 17


class TokenCounter:
    """Counts tokens as the tokenizer does, without adding begin or end tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parsed["normalizer"]:
            raise ValueError("a byte-level tokenizer without prefix space or normalizer is needed")
        added = [token["content"] for token in parsed["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.whole = whole_tokens(self.tokenizer, set(added))
        self.merged = lru_cache(MERGED_PIECES_KEPT)(self._merge)

    def _merge(self, piece: str) -> int:
        return sum(
            len(self.tokenizer.model.tokenize(symbols))
            for symbols, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        )

    def _pieces(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            cuts = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in cuts]
        return SPLIT.findall(text)

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            pieces = self._pieces(part)
            rest = [piece for piece in pieces if piece not in self.whole]
            total += len(pieces) - len(rest) + sum(map(self.merged, rest))
        return total


def whole_tokens(tokenizer: Tokenizer, added: set[str] = frozenset()) -> frozenset[str]:
    """The strings that the merges turn into exactly one token when they stand alone."""
    found = set()
    for symbols, number in tokenizer.get_vocab(with_added_tokens=False).items():
        if symbols not in added and len(tokenizer.model.tokenize(symbols)) == 1:
            text = tokenizer.decode([number], skip_special_tokens=False)
            if "�" not in text:
                found.add(text)
    return frozenset(found)


@lru_cache(2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every whole text.

    A NULL or empty text has 0 bytes and 0 tokens; repeated rows are counted
    each. The driver reads the tokenizer file and sends it to the tasks, so
    executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        count = _counter(definition.value).count
        return lambda text: (len(text.encode()), count(text))

    return map_texts(docs, start, {"n_bytes": pa.int64(), "n_tokens": pa.int64()}, id_col, text_col)


def document_token_counts(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counted = count_tokens(docs, os.path.join(folder, TOKENIZER_FILE))
    return counted.withColumn("over_limit", F.col("n_tokens") > OVER_LIMIT)
