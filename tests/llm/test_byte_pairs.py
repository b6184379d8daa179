"""BPE ids against tiktoken, and the round trip through decoding."""

import os
import random
import subprocess
import sys
import tracemalloc

import pytest
import tiktoken

import layerlake
from layerlake.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


def test_same_ids_as_tiktoken(spark, ranks_file):
    rng = random.Random(5)
    letters = "aaeinorst  \n'.,0123éßñ日本😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(150)]
    texts += ["".join(rng.choice("ACGT") for _ in range(100_000)), "".join(rng.choice("abé日") for _ in range(3000))]
    texts += [None, "", " ", "a" * 700, "-" * 300, " " * 200 + "x", "don't  we'll <|endoftext|>", "\x00\x1c\x85"] + texts[:5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={}
    )
    encoded = byte_pairs.decode(byte_pairs.encode(docs, ranks_file), ranks_file)
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in encoded.collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert byte_pairs.encode(docs.limit(0), ranks_file).count() == 0


def test_lengths_around_the_longest_folded_piece(spark, ranks_file):
    rng = random.Random(8)
    texts = ["".join(rng.choice("etaoin") for _ in range(n)) for n in (2, 3, 61, 62, 63, 64, 65) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = byte_pairs.read_ranks(ranks_file)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r.ids for r in byte_pairs.encode(docs, ranks_file).collect()}
    assert got == {i: library.encode_ordinary(text) for i, text in enumerate(texts)}


def test_the_plan_does_not_search_the_vocabulary(spark, ranks_file, capsys):
    """Expressions search a literal table from end to end, for every part of every rare word."""
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    byte_pairs.encode(docs, ranks_file).explain(True)
    plan = capsys.readouterr().out
    assert "aggregate(" in plan and "from_json" not in plan and len(plan) < 50_000


def test_frequent_pieces_stay_packed_on_the_driver(spark, ranks_file):
    rng = random.Random(2)
    words = ["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(10)) for _ in range(40_000)]
    texts = [" ".join(words[i : i + 400]) for i in range(0, len(words), 400)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tracemalloc.start()
    try:
        byte_pairs.encode(docs, ranks_file)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 12_000_000


def test_decoding_nulls_and_unknown_ids(spark, ranks_file):
    rows = [(1, None), (2, []), (3, [65, 66]), (4, None), (5, [67])]
    pieces = {rank: piece for piece, rank in byte_pairs.read_ranks(ranks_file).items()}
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    got = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode(encoded, ranks_file).collect()}
    assert got == {i: b"".join(pieces[rank] for rank in ids or []) for i, ids in rows}
    with pytest.raises(Exception, match="out of bounds"):
        byte_pairs.decode(spark.createDataFrame([(1, [10**6])], "doc_id long, ids array<int>"), ranks_file).collect()


def test_python_workers_need_no_pandas():
    """Workers stay in memory from one job to the next, with every library that a job has loaded."""
    code = "import sys, layerlake.llm.byte_pairs, layerlake.llm.line_dedup; sys.exit('pandas' in sys.modules)"
    folder = os.path.dirname(os.path.dirname(layerlake.__file__))
    assert subprocess.run([sys.executable, "-c", code], cwd=folder).returncode == 0
