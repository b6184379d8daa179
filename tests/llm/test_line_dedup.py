"""Repeated line runs against a direct search over all runs."""

import random

from layerlake.llm.line_dedup import document_line_dedup, remove_repeated_lines


def removed(df, min_words):
    return remove_repeated_lines(df, min_words).filter("removed_lines > 0").collect()


def expected(docs, min_words):
    """Remaining text of the documents that lose lines; texts without periodic lines."""
    split = {i: t.split("\n") for i, t in sorted(docs)}
    seen, gone = {}, {i: set() for i in split}
    for i, lines in split.items():
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(lines[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone[i].update(range(a, b + 1))
                    else:
                        seen[run] = i
    return {
        i: ("\n".join(x for n, x in enumerate(lines) if n not in gone[i]), len(gone[i]))
        for i, lines in split.items()
        if gone[i]
    }


def test_matches_a_search_over_all_runs(spark):
    rng = random.Random(3)
    pool = [" ".join(f"w{n}x{k}" for k in range(rng.randint(0, 6))) for n in range(60)]
    passages = [rng.sample(pool, 8) for _ in range(6)]
    docs = []
    for i in range(60):
        lines = [f"own {i} {n}" for n in range(3)]
        for passage in rng.sample(passages, 2):
            start = rng.randint(0, 4)
            lines += passage[start : start + rng.randint(2, 8)] + [f"between {i} {start}"]
        docs.append((i, "\n".join(lines)))
    docs += [(100 + i, docs[i][1]) for i in range(0, 20, 3)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in removed(df, 12)}
    assert got == expected(docs, 12)


def test_odd_rows(spark):
    line = "a line of five words"
    rows = [
        (1, "\n".join([line] * 9), "x"),
        (1, "\n".join([line] * 9), "x"),
        (1, "another text under the same id", "x"),
        (2, "\n".join([line] * 9), "x"),
        (3, None, None),
        (4, "", "x"),
        (5, "short", "x"),
        (6, "short", "x"),
        (None, "\n".join([line] * 9), "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    got = sorted((r.doc_id, r.text, r.removed_lines) for r in removed(df, 10))
    kept = "\n".join([line] * 2)  # the first copy of a run of ten words is two lines
    assert got == [(1, kept, 7), (1, kept, 7), (2, "", 9)]
    assert remove_repeated_lines(df, 10).count() == len(rows)
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_the_job_returns_documents_that_lose_nothing(spark, tmp_path):
    passage = "\n".join(f"line {n} of a long passage" for n in range(12))
    rows = [(1, passage), (2, f"{passage}\nown end"), (3, "a text of its own"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.text, r.removed_lines) for r in document_line_dedup(spark, str(tmp_path)).collect()}
    assert got == {1: (passage, 0), 2: ("own end", 12), 3: ("a text of its own", 0), 4: (None, 0)}
