"""What each of several text filters removes, in every order in which they could run.

A document is described by the set of filters that it fails, its mask. A mask decides what happens to the document at
every step of every order: it stays, it is removed, or it fails but had been removed before. All these outcomes are
fields of one big integer, so adding up the integers of many documents counts every outcome of every order at once.

Documents are first counted by part, mask and labels, so at most four times as many rows as there are masks reach the
sum of a part, however many documents it has. A field has 64 bits and no count reaches 2 ** 63, so no field runs over
into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendreport.llm.words import hash_words, slices, split_words, text_bytes

#: The filters on a text, each with the documents that fail it; ``E`` looks at the whole table.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are different",
    "C": "over 2% of the characters are A-Z",
    "D": "holds a mark of code or markup",
    "E": "has the same text as a document with a smaller id",
}
_MIN_WORDS, _MIN_PERCENT_DIFFERENT, _MAX_PERCENT_CAPITALS = 200, 50, 2
_MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
# Every character has exactly one byte that does not continue another one.
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80
_KEPT, _REMOVED, _REDUNDANT = range(3)
_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


@lru_cache(maxsize=4)
def packed_outcomes(n_filters: int) -> list[int]:
    """For each mask of failed filters, an integer with a 64-bit field for every order, step and outcome."""
    orders = np.array(list(permutations(range(n_filters))))
    packed = []
    for mask in range(1 << n_filters):
        fails = (mask >> orders & 1).astype(bool)
        gone = np.logical_or.accumulate(fails, axis=1)
        gone_before = np.pad(gone, ((0, 0), (1, 0)))[:, :-1]
        fields = np.stack([~gone, fails & ~gone_before, fails & gone_before], axis=2)
        packed.append(int.from_bytes(fields.astype("<u8").tobytes(), "little"))
    return packed


def _unpack(total: int, n_filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes: by order, step and outcome."""
    n_orders = len(list(permutations(range(n_filters))))
    fields = np.frombuffer(total.to_bytes(n_orders * n_filters * 3 * 8, "little"), "<u8")
    return fields.reshape(n_orders, n_filters, 3).astype(np.int64)


def _audit_part(counts: pa.Table, filters: str) -> pa.Table:
    """Sum the packed outcomes of one part's documents and report every step of every order."""
    packed = packed_outcomes(len(filters))
    every = good = toxic = 0
    for row in counts.to_pylist():
        own = row["n"] * packed[row["failed"]]
        every += own
        good += own * row["good"]
        toxic += own * row["toxic"]
    every, good, toxic = (_unpack(total, len(filters)) for total in (every, good, toxic))
    orders = np.array(list(permutations(range(len(filters)))))
    removed = every[:, :, _REMOVED]
    shapley = np.array([removed[orders == f].sum() for f in range(len(filters))])
    # What the last filter of an order still removes fails that filter alone.
    alone = np.zeros(len(filters), np.int64)
    alone[orders[:, -1]] = removed[:, -1]
    n = orders.size
    names = ["".join(filters[f] for f in order) for order in orders]
    columns = [pa.array([counts["part"][0].as_py()] * n), pa.array(np.repeat(names, len(filters))),
               pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32())]
    columns += [pa.array(values.ravel()) for values in (
        every[:, :, _KEPT], removed, every[:, :, _REDUNDANT], alone[orders], good[:, :, _REMOVED],
        toxic[:, :, _REMOVED], shapley[orders])]
    return pa.Table.from_arrays(columns, names=[field.split()[0] for field in _AUDIT.split(", ")])


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Per part, order of ``filters`` and step: what the step keeps, removes and would have removed.

    ``counts(part, failed, good, toxic, n)`` has the number ``n`` of documents for each part, set of failed filters
    (bit 0 is the first of ``filters``) and pair of labels, once each. Columns: ``part, filter_order, step`` (from 1);
    ``kept``, documents left after the step; ``removed``; ``redundant``, documents that fail the step's filter but were
    gone; ``unique_fails``, those that fail no other filter; ``good_lost`` and ``toxic_lost``, removed ones with that
    label; ``shapley``, what the filter removes in all orders together.
    """
    return counts.groupBy("part").applyInArrow(lambda table: _audit_part(table, filters), _AUDIT)


def text_failures(texts: pa.Array) -> np.ndarray:
    """The mask of the filters A to D that each text fails."""
    words = split_words(texts)
    hashes, text, n = hash_words(words), words.text, words.per_text
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    different = np.bincount(text[new], minlength=len(n))
    data, offsets = text_bytes(texts)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(kind[data]))[offsets])

    failed = [n < _MIN_WORDS, 100 * different < _MIN_PERCENT_DIFFERENT * n,
              100 * count(_CAPITALS) > _MAX_PERCENT_CAPITALS * count(_CHARACTERS), count(_MARKS) > 0]
    return sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failed))


def _with_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["digest"], pa.array(text_failures(batch["text"]), pa.int32())],
            names=["doc_id", "part", "digest", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, n`` of ``docs(doc_id, source, text)``, for :func:`audit_orders`.

    Of documents with the same text, the one with the smallest id passes filter ``E``; rows without an id come last,
    and of rows that share id and text only one passes. A null text is empty and a null source is the empty part.
    ``labels(doc_id, quality, toxic)`` may lack documents; of repeated rows the greatest values count.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text")) \
        .mapInArrow(_with_failures, "doc_id long, part string, digest binary, failed int")
    labelled = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("int")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"))
    known = rows.join(labelled, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic"))
    # Copies are counted before they meet, so a text that a third of all rows share is a few rows here.
    same = known.groupBy("digest", "failed", "part", "good", "toxic").agg(
        F.count("*").alias("n"), F.min(F.coalesce("doc_id", F.lit(2 ** 63 - 1))).alias("first_id"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first_id", "part", "good", "toxic"))
    is_copy = 1 << list(FILTERS).index("E")
    split = same.withColumn("originals", (place == 1).cast("long")).select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct((F.col("failed") + is_copy).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("of"))
    return split.groupBy("part", "of.failed", "good", "toxic").agg(F.sum("of.n").alias("n")).where("n > 0")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of documents, what every filter removes at each step of all orders of the five filters."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    return audit_orders(failure_counts(docs, labels), "".join(FILTERS))
