"""The corpus stages over small tables with odd rows."""

import random
import re

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ben", "dor", "fil", "gus", "hap") for c in ("a", "e", "on", "it")]


def lines(rng, count, words=12):
    return [" ".join(rng.choices(WORDS, k=words)) for _ in range(count)]


def write_tables(spark, folder, docs, labels=(), benchmark=()):
    schema = "doc_id long, text string, lang string, source string, score string"
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    texts = {i: "\n".join(lines(rng, 8)) for i in range(1, 31)}
    shared, item = lines(rng, 6), " ".join(rng.choices(WORDS, k=40))
    texts[40] = "\n".join([*lines(rng, 4), *shared])
    own = lines(rng, 5)
    texts[41] = "\n".join([*own, *shared])  # later copy of a run of 72 words
    texts[42] = texts[7]  # exact copy
    texts[43] = texts[8].replace("\n", " ")  # the same words in one line
    texts[44] = f"{lines(rng, 1)[0]}\n{item}\n{lines(rng, 1)[0]}"
    texts[45], texts[46] = None, ""
    texts[47] = "word " * 20_000  # a very long text of one word
    texts[48] = "žluťoučký kůň 東京 🐎 " + texts[9][:40]
    docs = [(i, text, None if i % 5 else "en", "site", "kept") for i, text in texts.items()]
    docs += [docs[3], (None, "\n".join(lines(rng, 8)), "en", None, None)]  # a repeated row, and one without an id
    write_tables(spark, tmp_path, docs, benchmark=[("b1", item), ("b2", None)])

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.text for r in found}
    assert len(found) == len(kept)
    # the text without words and the empty one are near-duplicates of each other
    assert set(kept) == (set(texts) - {42, 43, 44, 46}) | {None}
    assert kept[41].split() == " ".join(own).split()
    assert all(kept[i] == (texts[i] or "") for i in kept if i not in (None, 41))
    assert all((r.n_tokens > 0) == bool(r.text) and len(r.ids) == r.n_tokens for r in found)


def test_stages_keep_the_columns_and_pass_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_the_decoder_does_not_run_beside_the_encoder(spark, capsys):
    """Every Python step of a job has workers of its own, each with a vocabulary in memory."""
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    encoded = corpus_pipeline.encode_texts(spark, docs, "")
    encoded.explain()
    assert len(re.findall("MapInArrow|EvalPython", capsys.readouterr().out)) == 1
    assert {r.doc_id: r.text for r in encoded.collect()} == {1: "a text", 2: ""}
