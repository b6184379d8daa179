"""Quality rules whose cutoffs keep a stated share of good documents.

Every document gets a few measures of junk. A rule rejects a document whose
measure exceeds a cutoff. How strict the cutoffs are is not chosen by hand: for
each stratum of the corpus (its languages), documents that reviewers called good
show how often the rules together would reject good text, and the exact
(Clopper-Pearson) upper bound on that rate must stay below the allowed risk.
One fixed path tightens the cutoffs of all rules together. It is tried from its
loosest step to its strictest and the first step that fails ends the search,
which needs no correction for the number of steps or rules; only the error is
divided by the number of strata (Bonferroni). With four strata, 436 good
documents in a stratum are enough to prove a step that rejects none of them.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlake.llm.documents import held_out, map_texts
from layerlake.session import stored

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
RISK = 0.01
ERROR = 0.05

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
#: Measures of junk, each a share from 0 to 1.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
}
LOOSEST = 0.9
#: Where the path ends: shares that some ordinary texts exceed.
STRICTEST = {
    "symbol_share": 0.01,
    "duplicate_line_share": 0.2,
    "repeat_share": 0.1,
    "upper_share": 0.1,
    "mark_share": 0.02,
}
STEPS = 32
#: The cutoffs of all rules, step by step from the loosest to the strictest.
CUTOFFS = [
    {name: round(LOOSEST * (end / LOOSEST) ** (i / (STEPS - 1)), 4) for name, end in STRICTEST.items()}
    for i in range(STEPS)
]


def repeated_words(words: list) -> int:
    """How many words lie in a window of five words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measure(text: str) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper, n_marks, n_lines."""
    words = text.encode().split()  # on bytes, only the six ASCII white-space characters separate
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.isupper, text)),
        sum(map(text.count, "!?")),
        len(lines),
    )


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep=()) -> DataFrame:
    """The counts of every whole text; a NULL or empty text has zeros."""
    fields = {name: pa.int64() for name in (*COUNTS, "n_lines")}
    return map_texts(docs, lambda: measure, fields, id_col, text_col, keep)


def rejection_bound(rejected: int, total: int, error: float) -> float:
    """Exact upper confidence bound on a rate of which ``rejected`` of ``total`` were seen."""
    if rejected >= total:
        return 1.0
    logs = [
        math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
        for k in range(rejected + 1)
    ]

    def at_most(rate: float) -> float:
        return sum(
            math.exp(c + k * math.log(rate) + (total - k) * math.log1p(-rate))
            for k, c in enumerate(logs)
        )

    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        if at_most(rate) > error:
            low = rate
        else:
            high = rate
    return high


def choose_cutoff(rejected: list[int], total: int, risk: float, error: float) -> dict | None:
    """The strictest of CUTOFFS reached before the bound exceeds the risk; None if even the loosest does.

    ``rejected`` counts the good documents that each of CUTOFFS rejects.
    """
    chosen = None
    for cutoffs, count in zip(CUTOFFS, rejected):
        if count > risk * total or rejection_bound(count, total, error) > risk:
            break
        chosen = cutoffs
    return chosen


def exceeds(cutoffs: dict) -> Column:
    """Whether any measure exceeds its cutoff."""
    return F.expr(" OR ".join(f"{RULES[name]} > {cutoff}D" for name, cutoff in cutoffs.items()))


def fit_cutoffs(good: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> dict:
    """{stratum: {rule: cutoff}, or None without a proven step} from the measures of good documents.

    Only counts leave the executors: strata x 32 steps.
    """
    counts = [F.count_if(exceeds(cutoffs)).alias(f"step_{i}") for i, cutoffs in enumerate(CUTOFFS)]
    seen = good.groupBy(stratum).agg(F.count("*").alias("total"), *counts).collect()
    each = error / max(1, len(seen))
    return {
        row[stratum]: choose_cutoff([row[f"step_{i}"] for i in range(STEPS)], row["total"], risk, each)
        for row in seen
    }


def apply_cutoffs(measured: DataFrame, stratum: str, cutoffs: dict) -> DataFrame:
    """``measured`` with ``passes``: no measure exceeds its stratum's cutoff.

    A stratum without proven cutoffs rejects nothing.
    """
    broken = F.lit(False)
    for value, proven in cutoffs.items():
        if proven:
            broken |= F.col(stratum).eqNullSafe(F.lit(value)) & exceeds(proven)
    return measured.withColumn("passes", ~broken)


def document_quality_rules(spark, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it.

    Cutoffs come from documents labelled good, one in five of which is left
    out for testing. A document with under ten words, or with over a fifth of
    its words in repeated passages, fails before any cutoff.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id").distinct()
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # texts are measured once; only the narrow measures meet the labels
    measured = stored(measure_documents(docs, keep=("lang",)))
    reviewed = measured.join(good, "doc_id", "left_semi")
    cutoffs = fit_cutoffs(reviewed.filter(~base_failed), "lang")
    judged = apply_cutoffs(measured, "lang", cutoffs)
    return judged.select(
        "doc_id",
        *COUNTS[:5],
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passes")).alias("kept"),
    )
