"""Counting tokens without encoding: byte-pair merges on arrays that hold many words at once.

Texts are cut at spaces into pieces, and each different piece is counted once per worker. New pieces are merged
together: one array holds all their symbols, and every round looks up the rank of all neighbouring pairs and applies,
in each word at the same time, its pair of lowest rank. Words with no pair left are done; what is left of a word are
its tokens. A pair only appears after the merges that make its parts, so this gives the same symbols as one merge
after another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendreport.llm.tokenizer_files import load_tokenizer, tokenizer_text
from trendreport.llm.words import slices

_NO_RANK = np.int64(2 ** 40)


class TokenCounter:
    """Counts the tokens of texts for a BPE tokenizer whose words end at white space and that drops white space."""

    def __init__(self, text: str, most: int = 400_000):
        self.tokenizer, self.most, self.counts = load_tokenizer(text), most, {}
        model = json.loads(text)["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self._key(self.vocab[a], self.vocab[b]) for a, b in merges], np.int64)
        merged = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks, self.merged = keys[order], order, merged
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    @staticmethod
    def _key(left, right):
        return left * 2 ** 32 + right

    def _words(self, piece: str) -> tuple[int, list[str]]:
        """The number of added tokens in a piece, and its words in the tokenizer's byte letters."""
        parts = self.added.split(piece) if self.added else [piece]
        words = []
        for part in parts[::2]:
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            words += [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return len(parts) // 2, words

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of symbols left of each word."""
        left = np.zeros(len(words), np.int64)
        symbols = np.array([self.vocab[c] for w in words for c in (*w[:-1], w[-1] + self.suffix)], np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            pair = self._key(symbols[:-1], symbols[1:])
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], _NO_RANK)
            rank = np.append(rank, _NO_RANK)
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(begin, len(word)))
            lowest = np.minimum.reduceat(rank, begin)
            done = lowest == _NO_RANK
            left[word[begin[done]]] = size[done]
            chosen = (rank == np.repeat(lowest, size)) & (rank != _NO_RANK)
            # Of overlapping equal pairs (a a a), every second one merges, from the left.
            index = np.arange(len(chosen))
            run = index - np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            chosen &= run % 2 == 0
            symbols[chosen] = self.merged[rank[chosen]]
            stays = ~np.append(False, chosen[:-1]) & ~np.repeat(done, size)
            symbols, word = symbols[stays], word[stays]
        return left

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        pieces = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.counts) > self.most:
            self.counts.clear()
        new = list(set().union(*pieces) - self.counts.keys())
        if new:
            added, words = zip(*map(self._words, new))
            flat = [word for of_piece in words for word in of_piece]
            totals = np.append(0, np.cumsum(self.merge(flat)))
            limits = np.append(0, np.cumsum([len(of_piece) for of_piece in words]))
            counts = np.diff(totals[limits]) + added
            self.counts.update(zip(new, counts.tolist()))
        return [sum(map(self.counts.__getitem__, of_text)) for of_text in pieces]


@lru_cache(maxsize=1)
def _counter(text: str) -> TokenCounter:
    return TokenCounter(text)


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(tokenizer)
    for batch in slices(batches, "text", 2_000_000):
        counts = counter.count([text or "" for text in batch["text"].to_pylist()])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_tokens``; a null text counts as empty.

    ``tokenizer`` is the content of a tokenizer's .json file. Special tokens are not added, but their strings inside
    a text count as one token each, as the tokenizer takes them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(lambda batches: _counted(batches, shared.value),
                           "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, tokenizer_text("word_bpe_49k.json")) \
        .withColumn("over_limit", F.col("n_tokens") > 2048)
