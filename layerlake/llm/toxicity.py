"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one of the words
that are typical of toxic text, one of the words of ordinary text. A window of
the text that compresses better with the toxic dictionary is close to toxic
text. Windows are single words, so that one insult counts in a text of any
length. In the dictionaries and in a window every word is followed by the same
closing mark: a known word and its mark are one match, while an unknown word is
stored as it is, which makes the lengths differ clearly even for short words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlake.llm.documents import held_out, labelled_sample, map_texts

TOXIC_DOCUMENTS = 3000
ORDINARY_DOCUMENTS = 6000
TYPICAL_SHARE = 0.015
TYPICAL_RATIO = 10
ORDINARY_WORDS = 4000
LEVEL = 3
LEAD = bytes(range(128, 160))
CLOSE = bytes(range(1, 9)) + bytes(range(14, 22))
PUNCTUATION = b".,;:!?\"'()"
STRONGEST = 2
WORDS_KEPT = 1 << 17


def words_of(text: str) -> list[bytes]:
    return [word.strip(PUNCTUATION) for word in text.lower().encode().split()]


class CompressionDistance:
    """How many bytes fewer a word takes with the toxic dictionary than with the ordinary one."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        self.compressors = [self._compressor(words) for words in (ordinary, toxic)]
        self.distance = lru_cache(WORDS_KEPT)(self._distance)

    @staticmethod
    def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
        content = b"".join(b" " + word + CLOSE for word in words) + LEAD
        trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            dict_data=trained, level=LEVEL, write_checksum=False, write_content_size=False
        )

    def _distance(self, word: bytes) -> int:
        window = LEAD + b" " + word + CLOSE
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        return ordinary - toxic

    def measure(self, text: str) -> float:
        """Mean of the two largest distances of the text's windows; 0 for a text without words."""
        strongest = sorted(map(self.distance, words_of(text)))[-STRONGEST:]
        return sum(strongest) / STRONGEST


@lru_cache(2)
def _model(toxic: tuple[bytes, ...], ordinary: tuple[bytes, ...]) -> CompressionDistance:
    return CompressionDistance(list(toxic), list(ordinary))


def typical_words(toxic: DataFrame, ordinary: DataFrame) -> tuple[tuple[bytes, ...], tuple[bytes, ...]]:
    """The words of the two dictionaries, the most telling last.

    A word is typical of toxic text if at least 1.5 percent (and three) of the
    toxic documents hold it, ten times the share of the ordinary ones.
    """

    def distinct_words():
        return lambda text: (sorted(set(words_of(text)) - {b""}),)

    both = toxic.select("text", F.lit(1).alias("toxic")).union(ordinary.select("text", F.lit(0).alias("toxic")))
    words = map_texts(both, distinct_words, {"words": pa.list_(pa.binary())}, "toxic").cache()
    n_toxic, n_all = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    n_ordinary = n_all - n_toxic
    counts = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")
    )
    ratio = (F.col("a") / max(1, n_toxic)) / ((F.col("b") + 0.5) / max(1, n_ordinary))
    is_typical = (F.col("a") >= max(3, TYPICAL_SHARE * n_toxic)) & (ratio >= TYPICAL_RATIO)
    typical = counts.filter(is_typical).orderBy(F.col("a") * F.log(ratio), "word").collect()
    usual = counts.filter(~is_typical & (F.col("b") > 1)).orderBy(F.desc("b"), "word").limit(ORDINARY_WORDS).collect()
    words.unpersist()
    return tuple(bytes(r["word"]) for r in typical), tuple(bytes(r["word"]) for r in usual[::-1])


def calibrate(distances: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from distance to probability.

    Two made-up rows, a toxic one at distance 20 and an ordinary one at -20,
    keep the curve finite when the classes are separable or one is missing.
    """
    x = np.c_[np.r_[distances, 20.0, -20.0], np.ones(len(distances) + 2)]
    y = np.r_[toxic, 1.0, 0.0]
    weights = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * weights), -1, 1)
    return float(weights[0]), float(weights[1])


def score_toxicity(
    docs: DataFrame, toxic: DataFrame, ordinary: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, distance, score) of every whole text; score is a probability.

    ``toxic`` and ``ordinary`` hold labelled documents (id, text) to learn from:
    two thirds of them make the dictionaries, the rest the calibration. A NULL
    or empty text has distance 0. Repeated rows are scored each.
    """
    for_words = F.pmod(F.xxhash64(id_col, F.lit("calibration")), F.lit(3)) > 0
    labelled = [d.select(id_col, F.col(text_col).alias("text")) for d in (toxic, ordinary)]
    model = typical_words(*(d.filter(for_words) for d in labelled))

    def measure():
        distance = _model(*model).measure
        return lambda text: (distance(text),)

    fields = {"distance": pa.float64()}
    known = [
        map_texts(d.filter(~for_words), measure, fields, id_col).select("distance").toPandas()["distance"].to_numpy()
        for d in labelled
    ]
    slope, offset = calibrate(np.concatenate(known), np.repeat([1.0, 0.0], [len(k) for k in known]))
    score = 1 / (1 + F.exp(-(F.col("distance") * slope + offset)))
    return map_texts(docs, measure, fields, id_col, text_col).withColumn("score", score)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    toxic, ordinary = (
        docs.join(F.broadcast(labelled_sample(labels, "toxic", value, rows)), "doc_id", "left_semi")
        for value, rows in ((1, TOXIC_DOCUMENTS), (0, ORDINARY_DOCUMENTS))
    )
    return score_toxicity(docs, toxic, ordinary).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
