"""A quality score for documents, learned from labelled ones.

A logistic regression over hashed n-grams of words, and of word shapes (case,
digits and punctuation at both ends), so that it also judges words it has not
seen. It is trained with follow-the-regularised-leader updates, which keep a
learning rate for each weight and set those without use to zero. Scoring is a
sparse dot product with a weight vector of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Weights, the last of which is the constant.
BUCKETS = 1 << 18
#: Labelled documents to learn from, at most about; updates made from them, repeats included.
EXAMPLES, UPDATES = 10_000, 20_000
#: Learning rate and penalties on weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
#: Upper-case letters to A, lower-case and non-ASCII ones to a, digits to 0.
SHAPE = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values (of length 1 together, but for the constant) of a text's n-grams."""
    data = (text or "").encode("utf-8", "replace")
    words = np.fromiter(map(crc32, data.split()), np.int64)
    shapes = np.fromiter((crc32(x[:2] + x[-2:]) for x in data.translate(SHAPE).split()), np.int64)
    again = np.full(np.count_nonzero(words[1:] == words[:-1]), 7)
    kinds = [words, words[1:] * 3 + words[:-1] + 1, shapes + 2, shapes[1:] * 5 + shapes[:-1] + 3, again]
    hashed = np.concatenate(kinds) * 0x9E3779B1 % (1 << 40) >> 11
    bucket, count = np.unique(hashed % (BUCKETS - 1), return_counts=True)
    value = count / max(1.0, np.sqrt(np.square(count, dtype=np.float64).sum()))
    return np.append(bucket, BUCKETS - 1), np.append(value, 1.0)


class FollowTheLeader:
    """Weights of a logistic regression under follow-the-regularised-leader updates."""

    def __init__(self) -> None:
        self.gradients, self.squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (probability(w @ value) - label) * value
        squares = self.squares[at] + gradient**2
        self.gradients[at] += gradient - (np.sqrt(squares) - np.sqrt(self.squares[at])) / ALPHA * w
        self.squares[at] = squares


def probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = FollowTheLeader()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            model.learn(*features(text.as_py()), label.as_py())
    weights = model.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``label`` of 0 or 1) on the texts of ``docs``.

    Learns from all labels or, if there are more than ``examples``, from about
    that many, chosen by a hash of the id. One task reads their texts one after
    another. Rows without id or label are left out; no labels give zeros.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    count = max(1, labels.count())
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < examples * 1_000_000 // count
    chosen = labels.where(chance).select("doc_id", F.col("label").cast("int").alias("label"))
    rounds = max(1, min(20, UPDATES // min(count, examples)))
    read = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # about ``examples`` rows
        .select("text", "label", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"), F.xxhash64("doc_id", "text").alias("order"))
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("round", "order"), "label")
        .select("text", "label")
    )
    weights = np.zeros(BUCKETS)
    for bucket, weight in read.mapInArrow(_train, "bucket long, weight double").collect():
        weights[bucket] = weight
    return weights


def score(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that a text is good, an empty or NULL one included."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> float:
            at, value = features(text)
            return probability(weights[at] @ value)

        return pd.Series([one(x) for x in texts], dtype="float64")

    return of(text)


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    Columns: ``doc_id``; ``held_out``, true for the third of ids never learned
    from; ``score``; ``predicted``, 1 for a score of at least 0.5. A NULL id is
    neither learned from nor held out.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(docs["text"], weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
