"""Secrets in texts: candidates by shape, false alarms removed by a random forest.

Every run of 16 or more letters, digits and key characters is a candidate. A
random forest, trained from findings that reviewers labelled, then judges it by
its length, by how often letters, digits and cases alternate, by how much of it
consists of dictionary words, by the path of the document and by the characters
next to it. Everything runs as DataFrame operations and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlake.session import checkpoint_dir

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
SPACES = r"[\x20\x09-\x0D]+"
KEY_WORDS = r"(?i)(pass|pwd|secret|token|key|auth|cred|bearer)"
#: The end of what stands before a run, from the last character that ends a setting or a parameter.
NAME = r"[^,;&?{}]*$"
ASSIGNED = r"[=:][=:>\s\"'`\\]*$"
CONTEXT = 60
TEST_PATHS = r"(?i)(test|example|sample|mock|fixture)"
LETTER_CASES = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)
ALTERNATION = "a(?=[^a])|A(?=[^A])|0(?=[^0])|[^aA0](?=[aA0])"
DICTIONARY_WORDS = 300
TREES = 20
FEATURES = [
    "length", "digits", "capitals", "alternations", "word_cover", "distinct_characters",
    "key_word_inside", "key_word_before", "assigned", "assigns", "quoted", "slashes", "test_path",
]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id, path, word_no, run_no, value, before, after): every candidate with its neighbours.

    A word without white space can hold several runs, numbered from 0. ``before``
    and ``after`` are up to 60 characters on either side, from the next run or
    the next words at most. NULL, empty and short texts have no candidates;
    repeated rows give repeated candidates.
    """
    words = F.split(F.col(text_col), SPACES)
    spans = docs.filter(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col), F.col(path_col).alias("path"), words.alias("words")
    )
    found = F.filter(
        F.transform(
            "words",
            lambda word, i: F.when(
                (F.length(word) >= 16) & word.rlike(CANDIDATE), F.struct(i.alias("word_no"), word.alias("word"))
            ),
        ),
        lambda hit: hit.isNotNull(),
    )
    at, size = F.col("word_no"), F.lit(CONTEXT)
    earlier = F.transform(
        F.slice("words", F.greatest(at - 1, F.lit(1)), F.least(at, F.lit(2))), lambda word: F.right(word, size)
    )
    parts = (
        spans.select(id_col, "path", "words", F.inline(found))
        .withColumn("earlier", F.concat_ws(" ", earlier, F.lit("")))
        .withColumn("later", F.concat(F.lit(" "), F.left(F.coalesce(F.get("words", at + 1), F.lit("")), size)))
        .withColumn("runs", F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)))
        .withColumn("gaps", F.split("word", CANDIDATE, -1))
        .drop("words", "word")
    )
    # each run takes its neighbours along, so that no row repeats the whole word
    count = F.size("runs")
    runs = F.arrays_zip(
        F.col("runs").alias("value"),
        F.slice("gaps", F.lit(1), count).alias("gap"),
        F.slice(F.concat(F.array("earlier"), "runs"), F.lit(1), count).alias("previous"),
        F.slice("gaps", F.lit(2), count).alias("next_gap"),
        F.slice(F.concat("runs", F.array("later")), F.lit(2), count).alias("next"),
    )
    return parts.select(id_col, "path", "word_no", F.posexplode(runs).alias("run_no", "run")).select(
        id_col,
        "path",
        "word_no",
        "run_no",
        "run.value",
        F.right(F.concat("run.previous", "run.gap"), size).alias("before"),
        F.left(F.concat("run.next_gap", "run.next"), size).alias("after"),
    )


def dictionary(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent lower-case words of three to nine letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
    counted = words.filter(F.length("word").between(3, 9)).groupBy("word").count()
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """``found`` with the columns in FEATURES; ``words`` is the dictionary."""
    value, size = F.col("value"), F.length("value")
    name = F.regexp_extract("before", NAME, 0)
    shape = F.translate(value, *LETTER_CASES)

    def share(count: Column) -> Column:
        return count / size

    in_words = F.lit(0)
    if words:
        known = "|".join(sorted(words, key=len, reverse=True))
        in_words = size - F.length(F.regexp_replace(F.lower(value), known, ""))
    made = {
        "length": size,
        "digits": share(F.regexp_count(value, F.lit("[0-9]"))),
        "capitals": share(F.regexp_count(value, F.lit("[A-Z]"))),
        "alternations": share(F.regexp_count(shape, F.lit(ALTERNATION))),
        "word_cover": share(in_words),
        "distinct_characters": share(F.size(F.array_distinct(F.split(value, "")))),
        "key_word_inside": value.rlike(KEY_WORDS),
        "key_word_before": name.rlike(KEY_WORDS),
        "assigned": name.rlike(ASSIGNED),
        "assigns": F.col("after").rlike("^[\"'`\\\\]*\\s*[=:][\\s\"'`\\\\]*\\w"),
        "quoted": name.rlike("[\"'`]$"),
        "slashes": F.regexp_count(F.concat(F.regexp_extract(name, r"\S*$", 0), value), F.lit("[/.@]")),
        "test_path": F.coalesce(F.col("path"), F.lit("")).rlike(TEST_PATHS),
    }
    return found.withColumns({name: column.cast("double") for name, column in made.items()})


def find_secrets(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """(id, word_no, run_no, value, score): the candidates that the forest takes for secrets.

    ``findings`` are candidates as ``candidates`` returns them, with ``label`` 1
    for a secret and 0 for a false alarm. If they hold one label only, or none,
    nothing can be learnt and every candidate is reported with score 1.
    """
    checkpoint_dir(docs.sparkSession)
    words = dictionary(docs, text_col)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    reviewed = vector.transform(with_features(findings, words)).select("features", F.col("label").cast("double"))
    reviewed = reviewed.filter("label IS NOT NULL").checkpoint()
    found = vector.transform(with_features(candidates(docs, id_col, text_col, path_col), words))
    if reviewed.select("label").distinct().count() < 2:
        return found.select(id_col, "word_no", "run_no", "value", F.lit(1.0).alias("score"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=7).fit(reviewed)
    judged = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.filter("score >= 0.5").select(id_col, "word_no", "run_no", "value", "score")
