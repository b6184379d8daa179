"""Quality classifier learnt from trusted good documents and unlabelled ones.

No document has to be labelled bad. A logistic model minimises the non-negative
unbiased risk of positive-unlabelled learning: the good documents stand for
their share of the unlabelled ones, so what remains of the unlabelled risk is
that of the bad documents. That remainder cannot be negative; when the model
drives it below zero, it has begun to learn single rows by heart, and the step
is reversed. The share of good documents is estimated from the reviewed sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlake.llm.documents import held_out, labelled_sample, map_texts

GOOD_DOCUMENTS = 4000
UNLABELLED_DOCUMENTS = 4000
PAIR_FEATURES = 512
STEPS = 600
GOOD_FROM = 0.3


def features(text: str) -> np.ndarray:
    """Shares of hashed neighbouring bytes, and measures of repetition, case and length."""
    data = np.frombuffer(text.encode(), np.uint8)
    pairs = data[:-1].astype(np.int32) * 31 + data[1:].astype(np.int32) * 517
    counts = np.bincount(pairs % PAIR_FEATURES, minlength=PAIR_FEATURES)
    words, lines = text.split(), text.split("\n")
    letters, n_words = max(1, len(text)), max(1, len(words))
    kinds = np.bincount(data, minlength=256)
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    measures = [
        len(set(words)) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        len(set(lines)) / len(lines),
        kinds[65:91].sum() / letters,
        kinds[48:58].sum() / letters,
        marks / letters,
        letters / n_words / 10,
        np.log1p(len(words)) / 10,
        float(len(words) < 10),
    ]
    return np.r_[np.sqrt(counts / letters), measures].astype(np.float32)


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights and offset of the model with the least non-negative risk (logistic loss)."""
    x = np.vstack([good, unlabelled])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    good, unlabelled = (np.c_[(rows - centre) / scale, np.ones(len(rows))] for rows in (good, unlabelled))
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        of_good, of_unlabelled = good @ weights, unlabelled @ weights
        called_good, called_unlabelled = (1 / (1 + np.exp(-z)) for z in (of_good, of_unlabelled))
        bad_risk = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_good).mean()
        bad_slope = called_unlabelled @ unlabelled / len(unlabelled) - prior * (called_good @ good) / len(good)
        if bad_risk >= 0:
            slope = bad_slope + prior * ((called_good - 1) @ good) / len(good)
        else:
            slope = -bad_slope
        slope = slope + 1e-3 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    plain = weights[:-1] / scale
    return np.r_[plain, weights[-1] - plain @ centre]


def _feature_rows(docs: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    start = lambda: lambda text: (features(text),)
    rows = map_texts(docs, start, {"features": pa.list_(pa.float32())}, id_col, text_col).toArrow()
    return rows["features"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, len(features("")))


def score_quality(
    docs: DataFrame,
    good: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(id, the columns in ``keep``, score) of every whole text; score is the probability that it is good.

    ``good`` and ``unlabelled`` are bounded samples of documents; ``prior`` is
    the share of good ones among the unlabelled. A NULL text counts as empty.
    Without any document to learn from, every score is the prior.
    """
    samples = [_feature_rows(sample, id_col, text_col) for sample in (good, unlabelled)]
    if min(map(len, samples)):
        weights = fit_positive_unlabelled(*samples, prior)
    else:
        weights = np.r_[np.zeros(len(features(""))), np.log(prior / (1 - prior))]

    def start():
        return lambda text: (float(1 / (1 + np.exp(-np.clip(features(text) @ weights[:-1] + weights[-1], -40, 40)))),)

    return map_texts(docs, start, {"score": pa.float64()}, id_col, text_col, keep)


def learn_and_score(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, the columns in ``keep``, score) of ``docs``, learnt from the labelled documents among them.

    The held-out fifth of the documents is scored but never learnt from.
    """
    reviewed = labels.filter(F.col("quality").isNotNull() & ~held_out())
    prior = reviewed.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = min(0.98, max(0.02, 0.5 if prior is None else prior))
    chosen = labelled_sample(labels, "quality", 1, GOOD_DOCUMENTS)
    others = labelled_sample(docs.select("doc_id", F.lit(0).alias("any")), "any", 0, UNLABELLED_DOCUMENTS)
    good, unlabelled = (docs.join(F.broadcast(ids), "doc_id", "left_semi") for ids in (chosen, others))
    return score_quality(docs, good, unlabelled, prior, keep=keep)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document; from 0.3 on it counts as good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return learn_and_score(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
