"""Text quality by how well examples of good and bad texts help to compress it.

Two zstandard dictionaries are built from texts labelled good and bad.  Each
text is compressed with both, in parts of ``PART_BYTES``; the difference of the
sizes over their sum says which examples it resembles.  A logistic curve, fitted
to labelled texts that the dictionaries haven't seen, turns this difference,
together with the text's length and how well it compresses at all, into the
probability of a good text.

At most ``MAX_LABELLED`` labelled texts are used, chosen by a hash of their id.
Null texts count as empty; every row gets a score.  Without labels of both kinds
there is nothing to tell apart, and all rows score the share of good labels
(0.5 without any).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LABELLED = 8000
DICTIONARY_BYTES = 112_640
PART_BYTES = 1024
SAMPLE_BYTES = 8192  # parts in which labelled texts are given to the dictionary builder
GOOD_SCORE = 0.7


def _dictionary(texts: list[bytes]) -> zstandard.ZstdCompressionDict:
    parts = [t[i : i + SAMPLE_BYTES] for t in texts for i in range(0, len(t), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts)
    except zstandard.ZstdError:  # too few texts to find what they share: take them as they are
        return zstandard.ZstdCompressionDict(b"".join(parts)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


@dataclass
class Model:
    dictionaries: list[bytes]  # for bad and good texts
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in self.dictionaries]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.dictionaries:
            return np.full(len(texts), self.weights[0])
        return 1 / (1 + np.exp(-(features(self.compressors(), texts) @ self.weights)))


def features(compressors: list[zstandard.ZstdCompressor], texts: list[bytes]) -> np.ndarray:
    """Size difference, compressed share and length of each text, with squares."""
    rows = []
    for text in texts:
        parts = [text[i : i + PART_BYTES] for i in range(0, len(text) or 1, PART_BYTES)]
        bad, good = (sum(len(c.compress(p)) for p in parts) for c in compressors)
        difference, share, size = 10 * (bad - good) / (bad + good), (bad + good) / (2 * len(text) + 20), np.log10(len(text) + 1)
        rows.append((1, difference, share, share**2, size, size**2, share * size))
    return np.array(rows, dtype=float).reshape(-1, 7)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), slope)
    return weights


def fit(texts: list[bytes], good: np.ndarray) -> Model:
    """Dictionaries from every other text of each kind, the curve from the rest."""
    turn = np.zeros(len(good), dtype=int)
    for kind in (False, True):
        turn[good == kind] = np.arange((good == kind).sum()) % 2
    if min((good & (turn == 0)).sum(), (~good & (turn == 0)).sum(), (turn == 1).sum()) == 0:
        return Model([], np.array([good.mean() if len(good) else 0.5]))
    chosen = [_dictionary([t for t, g, k in zip(texts, good, turn) if g == kind and not k]).as_bytes() for kind in (False, True)]
    model = Model(chosen, np.zeros(7))
    rest = np.flatnonzero(turn == 1)
    model.weights = _logistic(features(model.compressors(), [texts[i] for i in rest]), good[rest].astype(float))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """text and quality of up to ``most`` labelled documents."""
    chosen = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted.  Labels of
    rows where ``held_out`` is true are not used."""
    sample = labelled_sample(docs, labels.filter(~held_out)).toPandas()
    texts = [(t or "").encode() for t in sample["text"]]
    order = np.argsort([zlib.crc32(t) for t in texts], kind="stable")
    model = docs.sparkSession.sparkContext.broadcast(fit([texts[i] for i in order], sample["quality"].to_numpy()[order] == 1))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.value.scores([(t or "").encode() for t in column]))

    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
