"""Exact duplicates against grouping in plain Python."""

import hashlib
import random
import re
from collections import defaultdict

from layerlake.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def plain(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, sha) for i in ids]
    return sorted(found, key=repr)


def test_groups_equal_plain_python(spark):
    rng = random.Random(1)
    texts = ["", None, " ", "\n\t ", "a b", "a  b", "A b", "a b", "é", "é", "x" * 50_000, "x" * 49_999 + "y"]
    rows = [(i, rng.choice(texts), "other") for i in range(300)] + [(1000 + i, "common\ttext", None) for i in range(400)]
    rng.shuffle(rows)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows)


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", None), (None, "b", None), (None, "b", None), (2, "c", None)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept and r.doc_id) == [(1, 1, 3), (2, 2, 1)]
    assert [r.group_size for r in got if r.kept and r.doc_id is None] == [2]
    assert len(got) == len(rows)


def test_an_empty_table_gives_an_empty_result(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
