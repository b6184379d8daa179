"""The corpus operators on small made-up rows, odd ones included."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from layerlake.llm import (
    decontamination,
    quality,
    quality_rules,
    secrets,
    sharding,
    simhash,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, label string, size string"
ODD = [None, "", " ", "one", "two words", "same text here", "same text here", "x" * 5000, "a\nb\n" * 2000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "one", None, None)], SCHEMA)


def test_near_duplicates_match_an_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PATTERN_ROWS", 40)  # so that crowded patterns are refined
    rng = random.Random(2)
    codes = [rng.getrandbits(64) for _ in range(120)]
    for _ in range(400):
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    codes = sorted(set(codes))
    points = spark.createDataFrame([(c - (c >> 63 << 64), i) for i, c in enumerate(codes)], "code long, id long")
    label = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    links = simhash.near_links(points)
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [got.get(i, i) for i in range(len(codes))] == label


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (5, 5), (6, 5), (3, 3), (None, 3)} <= found
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_token_counts_match_the_tokenizer(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, path).collect() if r.doc_id is not None}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    for text in ("a<|endoftext|>b", "don't 123abc  \n x", "՘a 😀 \x85\x1c", "中文 한국어"):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_cuts_have_the_smallest_possible_capacity():
    rng = random.Random(1)
    for _ in range(50):
        sizes = np.array([rng.randint(1, 9) for _ in range(rng.randint(1, 12))])
        best = {0: 0}
        for _ in range(3):  # smallest possible largest shard for every prefix, shard by shard
            best = {
                end: min(max(best[s], int(sizes[s:end].sum())) for s in best if s <= end)
                for end in range(len(sizes) + 1)
            }
        starts = sharding.minimax_cuts(sizes, 3)
        assert max(int(part.sum()) for part in np.split(sizes, starts[1:])) == best[len(sizes)]


def test_contained_items_are_found_in_any_order(spark):
    item = [f"word{i}" for i in range(20)]
    texts = ["so " + " ".join(item) + " on", " ".join(item[10:] + ["and", "then"] + item[:10]), " ".join(item[:12]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "so word0")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items)
    got = sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found.collect())
    assert got == [(0, 7, 1.0, 1), (0, 9, 1.0, 1), (1, 7, 1.0, 2)]


def test_rule_measures_and_bound():
    line = "a b c d e"
    assert quality_rules.measure(f"{line}\n{line}\nx #")[:5] == (12, 12, 1, 1, 10)
    assert quality_rules.measure("") == (0,) * 8
    # nothing rejected among n: the exact bound is 1 - error ** (1 / n)
    assert quality_rules.rejection_bound(0, 50, 0.05) == pytest.approx(1 - 0.05 ** (1 / 50))
    assert quality_rules.choose_cutoff([0] * 32, 10, 0.01, 0.05) is None


def test_rules_decide_with_a_few_hundred_good_documents(spark):
    # made-up texts: 440 good ones in each of four languages, none in the fifth
    good = [(i, " ".join(f"w{i}x{j}" for j in range(20)), "abcd"[i % 4]) for i in range(4 * 440)]
    junk = {"symbols": "%$# && ** " * 9 + "word", "capitals": "SOME LOUD WORDS", "marks": "oh! no!! why?? so!!!", "lines": "a b\n" * 9}
    tests = [(i, text, lang) for lang in "ae" for i, text in enumerate([*junk.values(), "a plain text", None])]
    frame = lambda rows: quality_rules.measure_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), keep=("lang",)
    )
    cutoffs = quality_rules.fit_cutoffs(frame(good), "lang")
    judged = quality_rules.apply_cutoffs(frame(tests), "lang", cutoffs).collect()
    assert {(r.lang, r.doc_id) for r in judged if not r.passes} == {("a", i) for i in range(len(junk))}


def test_classifiers_separate_held_out_texts(spark):
    rng = random.Random(4)
    usual = [a + b for a in ("ta", "ro", "mi", "ne") for b in ("lo", "sa", "ti", "ku", "pe")]
    prose = lambda: " ".join(rng.choice(usual) for _ in range(40))
    plain = [(i, prose()) for i in range(150)]
    rude = [(i + 500, f"{prose()} grobble {prose()} snark") for i in range(60)]  # insults made up for the test
    junk = [(i + 900, "%%% ### " * 30) for i in range(40)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    tests = frame(plain[100:] + rude[40:] + [(-1, None)])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(tests, frame(rude[:40]), frame(plain[:100])).collect()}
    assert all((score >= 0.5) == (i >= 500) for i, score in scores.items())
    scored = quality.score_quality(frame(plain[100:] + junk[20:]), frame(plain[:60]), frame(plain[60:100] + junk[:20]), 0.66)
    assert all((r.score >= 0.3) == (r.doc_id < 900) for r in scored.collect())


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))  # made-up credentials
    word = lambda: "".join(rng.choice(("tion", "ment", "able", "inter")) for _ in range(5))
    docs = [(i, f"set token = {key()} now" if i % 2 else f"an odd {word()} word", "a/b") for i in range(80)]
    df = spark.createDataFrame([*docs, (-1, None, None)], "doc_id long, text string, source string")
    findings = secrets.candidates(df.filter("doc_id < 60")).selectExpr("*", "cast(doc_id % 2 as int) AS label")
    assert {r.doc_id for r in secrets.find_secrets(df, findings).collect()} == set(range(1, 80, 2))


def test_every_run_of_a_word_is_judged(spark):
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))  # made-up credentials
    page = "/assets/pages/overview"
    minified = lambda a, b: f'{{"page":"{page}","api_key":"{a}","n":1,"aws_secret_access_key":"{b}"}}'
    keys = [(key(), key()) for _ in range(60)]
    rows = [(i, minified(*pair), "a/b") for i, pair in enumerate(keys)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.candidates(df)
    first = found.filter("doc_id = 0").orderBy("run_no").collect()
    assert [r.value for r in first] == [page, keys[0][0], "aws_secret_access_key", keys[0][1]]
    assert [r.run_no for r in first] == [0, 1, 2, 3]
    assert first[1].before == f'{page}","api_key":"' and first[3].before == 'aws_secret_access_key":"'
    assert first[3].after == '"} '
    findings = found.filter("doc_id < 40").selectExpr("*", "int(run_no IN (1, 3)) AS label")
    got = {(r.doc_id, r.value) for r in secrets.find_secrets(df, findings).collect()}
    assert got == {(i, value) for i, pair in enumerate(keys) for value in pair}


def test_quality_rules_job_measures_every_document(spark, tmp_path):
    """Made-up documents: most are good, a few shout or have no words."""
    docs = [(i, f"a plain text with number {i} and ten words or more", "en") for i in range(600)]
    docs += [(600 + i, "BUY NOW!!! " * 12, "en") for i in range(5)] + [(700, None, None), (701, "", "en")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(610)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in quality_rules.document_quality_rules(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs)
    assert all(got[i].kept and not got[i].base_failed for i in range(600))
    assert not any(got[i].kept for i in (600, 601, 602, 603, 604, 700, 701))
    assert (got[700].n_words, got[700].word_chars, got[700].base_failed) == (0, 0, True)
