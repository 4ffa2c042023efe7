"""A text quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

The features of a text are its words, its pairs of neighbouring words and its runs of punctuation, each hashed to one
of a fixed number of slots. A word that follows itself makes the same pair whatever the word is, so repetition is
learned once and not for every word. A feature's value is its share of the text's features. The score is thus the
mean weight of the text's features: a sparse dot product, one lookup for each, over the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.llm.words import NOT_ALPHANUMERIC, SPACES, hash_runs, hash_words, slices, split_words, with_text_columns

SLOT_BITS = 18
#: Most labelled texts that a model is trained on.
MOST_LABELLED = 8_000
#: Texts that score at least this much count as good.
ACCEPTED_FROM = 0.3

_NOT_PUNCTUATION = bytes({*range(256)} - {*NOT_ALPHANUMERIC} | {*SPACES})
_SAME_WORD_AGAIN = np.uint64(0x5851F42D4C957F2D)
_PUNCTUATION = np.uint64(0x14057B7EF767814F)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every feature, and the index of its text."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    hashes = hash_words(words)
    at = words.spans(2)
    pairs = hash_runs(hashes, 2)[at]
    pairs[hashes[at] == hashes[at + 1]] = _SAME_WORD_AGAIN
    marks = split_words(texts, _NOT_PUNCTUATION)
    every = np.concatenate([hashes, pairs, hash_words(marks) ^ _PUNCTUATION])
    return (every >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate([words.text, words.text[at], marks.text])


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def _train(batches: Iterator[pa.RecordBatch], updates: int, rate: float, l1: float, l2: float) -> Iterator[pa.RecordBatch]:
    """Learn from labelled texts, one after another; the only output row holds the bias and all weights."""
    rows = []
    for batch in slices(batches, "text"):
        slot, text = _features(batch["text"])
        order = np.argsort(text, kind="stable")
        until = np.cumsum(np.bincount(text, minlength=batch.num_rows))
        for label, own in zip(batch["label"].to_pylist(), np.split(slot[order], until[:-1])):
            slots, count = np.unique(own, return_counts=True)
            rows.append((np.append(slots, 1 << SLOT_BITS), np.append(count / max(1, len(own)), 0.1), label))
    # The last slot is the bias. z and n are the sums that the update rule keeps for each slot.
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1e-3 + np.sqrt(n)) / rate + l2), 0)

    shuffled = np.random.default_rng(7)
    for _ in range(math.ceil(updates / max(1, len(rows)))):
        for i in shuffled.permutation(len(rows)):
            slots, values, label = rows[i]
            own_z, own_n = z[slots], n[slots]
            own = weights(own_z, own_n)
            gradient = (_probability(own @ values) - label) * values
            squared = own_n + gradient ** 2
            z[slots] = own_z + gradient - (np.sqrt(squared) - np.sqrt(own_n)) / rate * own
            n[slots] = squared
    yield pa.RecordBatch.from_arrays([pa.array([weights(z, n).astype("<f4").tobytes()], pa.binary())], names=["weights"])


def train_quality_model(labelled: DataFrame, updates: int = 50_000, rate: float = 2.0, l1: float = 1e-4,
                        l2: float = 1e-3) -> bytes:
    """Train on ``labelled(text, label)``, with labels 0 and 1, going over the rows until ``updates`` are made.

    The updates depend on each other, so one task makes them all; the caller bounds the rows. Without rows, every
    weight is 0 and every text scores 0.5.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).repartition(1)
    model = rows.mapInArrow(lambda batches: _train(batches, updates, rate, l1, l2), "weights binary").first()
    return bytes(model.weights) if model else bytes(4 * ((1 << SLOT_BITS) + 1))  # without rows, no task runs


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``text, label`` of up to ``most`` rows of ``labels(doc_id, quality)``, chosen by a hash of their ids.

    A fifth of all ids, those whose checksum is a multiple of 5, is never used, so it can measure the model.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id")) \
        .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id: str):
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``docs``, which has a ``text``, as ``row``, and its ``score`` from 0 to 1; higher is better.

    A null or empty text has no features and gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB, whatever it was trained on

    def score(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        weights = np.frombuffer(shared.value, "<f4")
        slot, text = _features(texts)
        total = np.bincount(text, weights[slot], len(texts))
        return [pa.array(_probability(total / np.maximum(1, np.bincount(text, minlength=len(texts))) + 0.1 * weights[-1]))]

    return with_text_columns(docs, "score double", score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict, by a model trained on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return with_quality(docs, model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the quality model accepts."""
    model = train_quality_model(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return with_quality(docs, model).where(F.col("score") >= ACCEPTED_FROM).select("row.*")
