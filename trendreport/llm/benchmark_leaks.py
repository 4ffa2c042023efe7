"""Benchmark passages in a corpus, found by Wu-Manber search over words.

The patterns are all runs of ``window`` consecutive words of the benchmark items. The search looks at a pair of words
of the text and reads from a shift table how far the end of the nearest possible pattern is; where no pattern has the
pair, it skips nearly a whole pattern. Only where a pattern can end does the pair select a bucket of patterns, which
are then compared with the text word by word.

Many stretches of many texts advance at once, as numpy arrays. Benchmarks are sent to the executors in blocks of a
fixed size: a larger benchmark takes more passes over the texts, not more memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.llm.words import NOT_ALPHANUMERIC, hash_runs, hash_words, split_words, with_text_columns
from trendreport.sources.outputs import fresh_folder

#: Benchmark text that one pass over the corpus searches for.
BLOCK_BYTES = 32_000_000
_STRETCH = 256
_SLOT_BITS = 20


@dataclass
class Patterns:
    """Patterns of one length. Each starts at a word of the items, whose hashes are held once for all patterns.

    ``start``, ``item`` and ``last``, the hash of a pattern's last pair of words, are in order of that pair.
    """

    length: int
    words: np.ndarray
    start: np.ndarray
    item: np.ndarray
    last: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, length: int, words: np.ndarray, start: np.ndarray, item: np.ndarray) -> Patterns:
        pair = min(2, length)
        pairs = hash_runs(words, pair)
        shift = np.full(1 << _SLOT_BITS, length - pair + 1, np.int64)
        for i in range(length - pair + 1):
            slot = _slot(pairs[start + i])
            shift[slot] = np.minimum(shift[slot], length - pair - i)
        last = pairs[start + length - pair]
        order = np.argsort(last, kind="stable")
        return cls(length, words, start[order], item[order], last[order], shift)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and item of every occurrence, in texts that begin at the words ``first``."""
        length, pair = self.length, min(2, self.length)
        pairs = hash_runs(hashes, pair)
        # ``at`` is the word where a stretch's next pattern may end; ``until`` is where the stretch ends.
        size = np.maximum(0, np.diff(first) - length + 1)
        n = -(-size // _STRETCH)
        text = np.repeat(np.arange(len(n)), n)
        inside = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * _STRETCH
        at = first[text] + length - 1 + inside
        until = np.minimum(at + _STRETCH, first[text + 1])
        ends = [at[:0]]
        while len(at):
            shift = self.shift[_slot(pairs[at - pair + 1])]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]
        at = np.concatenate(ends)
        last = pairs[at - pair + 1]
        low, high = np.searchsorted(self.last, last), np.searchsorted(self.last, last, "right")
        n = high - low
        begin = np.repeat(at - length + 1, n)
        pattern = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        for i in range(length):
            same = hashes[begin + i] == self.words[self.start[pattern] + i]
            begin, pattern = begin[same], pattern[same]
        return begin, self.item[pattern]


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def item_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """All runs of ``window`` words of each text; a text of fewer words, but not none, is one pattern."""
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    hashes, size = hash_words(words), words.per_text
    found = []
    for length in sorted({min(window, n) for n in size.tolist() if n}):
        at = words.spans(length)
        at = at[size[words.text[at]] >= window] if length == window else at[size[words.text[at]] == length]
        found.append(Patterns.of(length, hashes, at, words.text[at]))
    return found


def with_benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs``, which has a ``text``, as ``row``, with its occurrences of ``items(item_id, text)``.

    Columns: ``n_words``; ``n_hit``, words inside any occurrence; ``items``, the ids found, sorted as strings. Words
    are runs of ASCII letters and digits and of other characters outside ASCII, with A-Z in lower case. Null texts
    have no words. An item without an id is called by the empty string.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    found = docs
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ([r.item_id for r in rows], item_patterns([r.text for r in rows], window)))
        found = _with_hits_of_block(found, shared, again=block > 0)
        if n_blocks > 1:  # written down, so that this block's patterns can leave memory before the next block's come
            path = f"{fresh_folder(docs.sparkSession, 'benchmark-hits')}/found"
            found.write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
            shared.destroy()
    return found.select("row", "n_words", "n_hit", "items")


def _with_hits_of_block(docs: DataFrame, shared: Broadcast, again: bool) -> DataFrame:
    """Search for one block's item ids and patterns and add what earlier blocks hit: a bit for each word, and items."""

    def search(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
        ids, patterns = shared.value
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        hashes = hash_words(words)
        change = np.zeros(len(hashes) + 1, np.int64)
        items = [set() for _ in range(len(texts))]
        for some in patterns:
            begin, item = some.search(hashes, words.first)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + some.length, -1)
            text = np.searchsorted(words.first, begin, "right") - 1
            for t, i in np.unique(np.stack([text, item]), axis=1).T.tolist():
                items[t].add(ids[i])
        hit = np.cumsum(change[:-1]) > 0
        masks = [hit[a:b] for a, b in zip(words.first, words.first[1:])]
        if again:
            masks = [mask | np.unpackbits(np.frombuffer(before, np.uint8), count=len(mask)).astype(bool)
                     for mask, before in zip(masks, batch["hit"].to_pylist())]
            items = [now.union(before) for now, before in zip(items, batch["items"].to_pylist())]
        return [pa.array(words.per_text, pa.int64()), pa.array([int(mask.sum()) for mask in masks], pa.int64()),
                pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())]

    return with_text_columns(docs, "n_words long, n_hit long, items array<string>, hit binary", search, again)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words that repeat ten or more words of a benchmark item, and the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return with_benchmark_hits(docs, items).where("n_hit = 0").select("row.*")
