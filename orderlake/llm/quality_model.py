"""A quality classifier: logistic regression over hashed word n-grams.

Training follows the regularised leader (FTRL-proximal): weights exist only for
n-grams that have earned them, so the model stays sparse. A bounded sample of
labelled texts trains one model in one task. Scoring is a sparse dot product per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import others

#: Words, and runs of punctuation, which count as words. All beyond ASCII belongs to words.
_WORDS = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
BITS = 18
TRAINING_ROWS = 8_000


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of a text's words and word pairs; the squares of the values add up to 1."""
    words = np.array([*map(crc32, _WORDS.findall((text or "").encode("utf-8", "surrogatepass")))], np.uint64)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0)
    pairs = (words[:-1] << np.uint64(32) | words[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    places, counts = np.unique(np.concatenate([words & np.uint64((1 << BITS) - 1), pairs]).astype(np.int64), return_counts=True)
    return places, np.sqrt(counts / counts.sum())


@dataclass(frozen=True)
class Leader:
    """Settings of the training: learning rate, its smoothing, both penalties and passes over the rows."""

    rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.005
    l2: float = 0.01
    passes: int = 20

    def train(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
        """Weights by place; the last one is the constant term.

        Both labels weigh alike in sum. So a text of words that were never seen isn't good merely because most texts are.
        """
        share = [len(labels) / 2 / max(labels.count(label), 1) for label in (0, 1)]
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            own = z[at]
            pull = np.sign(own) * self.l1 - own
            return np.where(np.abs(own) <= self.l1, 0, pull / ((self.smoothing + np.sqrt(n[at])) / self.rate + self.l2))

        for _ in range(self.passes):
            for (places, values), label in zip(rows, labels, strict=True):
                at, x = np.append(places, 1 << BITS), np.append(values, 1.0)
                w = weights(at)
                g = share[label] * (_chance(w @ x) - label) * x
                grown = np.sqrt(n[at] + g * g) - np.sqrt(n[at])
                z[at] += g - grown / self.rate * w
                n[at] += g * g
        return weights(slice(None))


def _chance(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = TRAINING_ROWS, leader: Leader | None = None) -> np.ndarray:
    """Weights learned from at most `max_rows` rows with a label 0 or 1, those whose ids hash lowest.

    The sample is chosen among the labels, which have the documents' ids; only its texts leave their place.
    Rows without a label teach nothing; without any labelled row all weights are 0 and every score is 0.5.
    """
    leader = leader or Leader()
    order = F.xxhash64(F.col(id_col))
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col), order.alias("place"), F.col(label_col).cast("int").alias("label"))
              .orderBy("place").limit(max_rows))
    sample = (docs.select(F.col(id_col), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), id_col).select("place", "text", "label"))  # at most max_rows

    def weights(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "text"])
        own = leader.train([features(t) for t in rows["text"]], rows["label"].tolist())
        return pd.DataFrame({"weights": [own.astype(np.float32).tobytes()]})

    trained = sample.groupBy(F.lit(0).alias("all")).applyInPandas(weights, "weights binary").first()
    return np.frombuffer(trained["weights"], np.float32) if trained else np.zeros((1 << BITS) + 1, np.float32)


def with_scores(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The documents and `score`, the chance of label 1. Null and empty texts get the score of no words."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = sent.value
        for texts in batches:
            yield pd.Series([_chance(w[places] @ values + w[-1]) for places, values in map(features, texts)], dtype="float64")

    return docs.select(*others(docs, "score"), score(F.col(text_col)).alias("score"))
