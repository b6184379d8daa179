"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from layerlake.llm import lexical_search
from layerlake.llm.documents import new_table, one_row_batches

SCHEMA = "doc_id long, text string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    n_docs, n_terms = len(counted), sum(sum(found.values()) for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    ranking = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
        scores = []
        for doc_id, found in counted:
            size = 50 + 50 * sum(found.values()) * n_docs // n_terms
            score = sum(w * (10**9 * found[t] // (1000 * found[t] + 20 * size)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc_id))
        ranking += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranking)


@pytest.fixture
def corpus():
    """Made-up words with a few common ones, many equal texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "x-y", "A1b"]
    texts = [" ".join(rng.choices(words, weights=range(1, 66), k=rng.randint(1, 80))) for _ in range(500)]
    texts += ["w64 w63 w1"] * 200 + [None, "", " .,; ", "w3 " * 5000]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, None) for i, t in zip(ids, texts)]


def search(spark, docs, items, k):
    index = lexical_search.build_index(spark.createDataFrame(docs, SCHEMA).repartition(3), new_table(spark, "index"))
    return lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k)


def test_ranking_equals_an_exhaustive_one(spark, corpus, monkeypatch):
    items = [(1, "w1 W2 w3 été"), (2, "w64 w63"), (3, "unknown"), (4, None), (5, "w1 w1 x y naïve"), (6, "")]
    for k in (1, 7, 50):
        assert sorted(map(tuple, search(spark, corpus, items, k).collect())) == plain_ranking(corpus, items, k)


def test_splitting_to_single_documents_gives_the_same_ranking(corpus, monkeypatch):
    import numpy as np

    monkeypatch.setattr(lexical_search, "SHORT_INTERVAL", 1)
    rng = np.random.default_rng(3)
    key = np.unique(rng.integers(0, 12 * 300, 900))
    term, document, impact = key // 300, key % 300, rng.integers(1, 40, len(key))
    tables = lexical_search.ImpactTables(term, document, impact)
    for asked in ([0, 3, 5], [11], list(range(12))):
        asked = np.array(asked)
        best = []
        lexical_search.search_block(tables, asked, list(range(300)), best, 20)
        total = np.bincount(document, impact * np.isin(term, asked), 300).astype(int)
        want = sorted((-s, d) for d, s in enumerate(total) if s)[:20]
        assert sorted((-score, entry.id) for score, entry in best) == want


def test_empty_tables_and_repeated_queries(spark, corpus):
    assert search(spark, [], [(1, "w1")], 5).count() == 0
    assert search(spark, corpus, [], 5).count() == 0
    got = search(spark, corpus, [(1, "w1"), (1, "w2"), (None, "w1")], 5)
    assert sorted(map(tuple, got.collect())) == plain_ranking(corpus, [(1, "w1 w2")], 5)


def test_tasks_hold_few_blocks_at_a_time(spark, tmp_path):
    docs = spark.range(0, 6 * lexical_search.BLOCK_DOCUMENTS, 1, 1).selectExpr("id AS doc_id", "'w' AS text")
    index = lexical_search.build_index(docs, f"{tmp_path}/index")
    held = index.groupBy("_metadata.file_path").count().collect()
    assert sorted(r["count"] for r in held) == [2, 4]

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    with one_row_batches(spark):
        assert [r.n for r in index.mapInArrow(rows, "n long").collect()] == [1] * 6
