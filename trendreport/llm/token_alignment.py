"""Which tokens of two tokenizers cover the same text, and which pairs of tokens go together in a whole corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte is a shared cut, and between two
shared cuts lies a group of tokens that belong together. Groups are found by dividing: look for a shared cut near the
middle, by bisecting the other tokenizer's ends, then go on with both halves; what has no shared cut is a group.

Before a space or line feed that follows a word, both tokenizers always cut. So each different piece between such places
is encoded and aligned only once per worker, and all new pieces of a batch are divided at the same time.

Pairs of tokens are counted over the corpus. The most frequent pairs, a bounded number, are sent to the executors to rate
each document's links; links of all other pairs are joined with their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendreport.llm.tokenizer_files import tokenizer_text
from trendreport.llm.words import byte_strings, cut_at_spaces, ends_in_word, slices
from trendreport.sources.outputs import fresh_folder

#: Pairs of tokens, the most frequent ones, that are sent to every executor (24 MB).
MOST_SENT = 1_000_000
#: How a byte-level vocabulary of this kind splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, "
            "times array<int>")


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: its own if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_limits: np.ndarray, b_limits: np.ndarray) -> np.ndarray:
    """Divide texts into groups at the ends that tokens of both tokenizers share.

    Ends are offsets in all texts together; text ``t`` has the tokens from ``a_limits[t]`` to ``a_limits[t + 1]``, and
    likewise for ``b``, at least one each. Returns one row for each group, in order: its first and last limit in ``a``
    and in ``b``.
    """
    parts = np.stack([a_limits[:-1], a_limits[1:], b_limits[:-1], b_limits[1:]], 1)
    tried = np.zeros(len(parts), np.int64)
    groups = [parts[:0]]
    while len(parts):
        inner = parts[:, 1] - parts[:, 0] - 1  # ends of a inside the part; the last one is shared by all means
        done = tried >= inner
        groups.append(parts[done])
        parts, tried, inner = parts[~done], tried[~done], inner[~done]
        # From the middle outwards, to the left and right in turn.
        at = parts[:, 0] + inner // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        other = np.searchsorted(b_ends, a_ends[at])
        cut = b_ends[other] == a_ends[at]
        whole, at, other = parts[cut], at[cut] + 1, other[cut] + 1
        parts = np.concatenate([parts[~cut], np.stack([whole[:, 0], at, whole[:, 2], other], 1),
                                np.stack([at, whole[:, 1], other, whole[:, 3]], 1)])
        tried = np.concatenate([tried[~cut] + 1, np.zeros(2 * len(whole), np.int64)])
    found = np.concatenate(groups)
    return found[np.argsort(found[:, 0])]


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (``a``) and a sentencepiece model (``b``).

    Up to about ``most`` pieces of text are remembered with their groups and links.
    """

    def __init__(self, a: str, b: bytes, most: int = 300_000):
        model, letters = json.loads(a)["model"], byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()
                 if set(token) <= letters.keys()}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids must rise in the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces):
            raise ValueError("the model has pieces that go over a space or line feed")
        by_id = {i: token for token, i in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.b_bytes = pa.array([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                 for i, piece in enumerate(pieces)], pa.large_binary())
        self.space = self.b.piece_to_id("▁")
        self.known, self.most = {}, most

    def _ids(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a text by both tokenizers, or None if their tokens do not give the text back.

        The model puts a space before every text: it stands for the text's own, or is taken off again.
        """
        whole = text.decode()
        a, b = self.a.encode_ordinary(whole), self.b.encode(whole.removeprefix(" "))
        b = b[1:] if whole[0] != " " else b or [self.space]
        ids = np.array(a, np.int64), np.array(b, np.int64)
        given_back = (tokens.take(pa.array(own)).buffers()[2].to_pybytes() for tokens, own in zip((self.a_bytes, self.b_bytes), ids))
        return ids if all(back == text for back in given_back) else None

    def _learn(self, new: list[bytes]) -> None:
        """Remember each piece's groups as text, links, and numbers of tokens and groups; or None if tokens differ from it.

        Pieces that end in a word are encoded many at once, as both tokenizers cut between them.
        """
        joined = [piece for piece in new if ends_in_word(piece)]
        units = [joined[a:a + 1000] for a in range(0, len(joined), 1000)]
        units += [[piece] for piece in set(new).difference(joined)]
        encoded = []
        for unit in units:
            if ids := self._ids(b"".join(unit)):
                encoded.append((unit, ids))
            else:
                encoded += [([piece], self._ids(piece)) for piece in unit]
        self.known.update((piece, None) for unit, ids in encoded if not ids for piece in unit)
        right = [(unit, ids) for unit, ids in encoded if ids]
        if not right:
            return
        new = [piece for unit, _ in right for piece in unit]
        a, b = (np.concatenate(ids) for ids in zip(*(ids for _, ids in right)))
        ends = np.cumsum([len(piece) for piece in new])
        a_ends, b_ends = (np.cumsum(pc.binary_length(tokens).to_numpy()[ids]) for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        a_limits, b_limits = (np.append(0, np.searchsorted(own, ends) + 1) for own in (a_ends, b_ends))
        groups = shared_groups(a_ends, b_ends, a_limits, b_limits)
        # Between two neighbouring ends of either kind lies what one pair of tokens has in common.
        shared = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, shared)] << 32 | b[np.searchsorted(b_ends, shared)]
        link_limits = np.append(0, np.searchsorted(shared, ends) + 1) * 8
        # Each token as text, with the sign before it: group by group, those of a before those of b.
        signs = [np.full(len(ids), ord(","), np.uint8) for ids in (a, b)]
        signs[0][groups[:, 0]], signs[1][groups[:, 2]] = ord(";"), ord("|")
        of_a, of_b = (np.repeat(np.arange(len(groups)), groups[:, i + 1] - groups[:, i]) for i in (0, 2))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + groups[of_a, 2]] = np.arange(len(a))
        order[np.arange(len(b)) + groups[of_b, 1]] = len(a) + np.arange(len(b))
        sign = pa.array(np.concatenate(signs)[order].view("S1").astype("U1"))
        shown = pc.binary_join_element_wise(sign, pa.array(np.concatenate([a, b])[order]).cast(pa.string()), "").cast(pa.large_string())
        _, offsets, text = shown.buffers()
        text, links = text.to_pybytes(), links.tobytes()
        text_limits = np.frombuffer(offsets, np.int64, len(shown) + 1)[a_limits + b_limits].tolist()
        n_groups = np.diff(np.searchsorted(groups[:, 0], a_limits)).tolist()
        self.known.update(zip(new, zip(
            (text[i:j] for i, j in zip(text_limits, text_limits[1:])),
            (links[i:j] for i, j in zip(link_limits.tolist(), link_limits[1:].tolist())),
            np.diff(a_limits).tolist(), np.diff(b_limits).tolist(), n_groups)))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: numbers of tokens of ``a`` and ``b``, groups and links, the groups' checksum, different links and how often."""
        spaced = pc.binary_join_element_wise(" ", texts.cast(pa.string()).fill_null(""), "")
        pieces, first = cut_at_spaces(pc.if_else(pc.equal(spaced, " "), "", spaced))
        if len(self.known) > self.most:
            self.known.clear()
        coded = pieces.dictionary_encode()
        different = byte_strings(coded.dictionary)
        self._learn([piece for piece in different if piece not in self.known])
        found = [self.known[piece] for piece in different]
        wrong = np.array([row is None for row in found], bool)
        shown, links, *numbers = zip(*(row or (b"", b"", 0, 0, 0) for row in found)) if found else ((),) * 5
        at = coded.indices.to_numpy()
        # A text with a piece that its tokens do not give back has no tokens at all.
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        right = np.bincount(text[wrong[at]], minlength=len(texts)) == 0
        n_links = np.array([len(own) // 8 for own in links], np.int64)
        total = lambda values: np.diff(np.append(0, np.cumsum(np.array(values, np.int64)[at]))[first]) * right
        totals = [total(values) for values in (*numbers, n_links)]

        joined = pa.array(shown, pa.large_binary()).take(pa.array(at))
        limits = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[first] if len(joined) else np.zeros(len(texts) + 1, np.int64)
        data = memoryview(joined.buffers()[2] or b"")
        sums = [hashlib.sha256(data[i + 1:j]).hexdigest() if n else "" for i, j, n in zip(limits, limits[1:], totals[0])]

        kept = right[text]
        every = pa.array(links, pa.large_binary()).take(pa.array(at[kept]))
        every = np.frombuffer(every.buffers()[2] or b"", np.int64) if len(every) else np.zeros(0, np.int64)
        coded = pa.array(every).dictionary_encode()
        pair = coded.dictionary.to_numpy()
        of = np.repeat(text[kept], n_links[at[kept]])
        key, times = np.unique(of * len(pair) + coded.indices.to_numpy(), return_counts=True)
        ends = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * max(1, len(pair))), pa.int32())
        return [*(pa.array(values) for values in totals), pa.array(sums, pa.string()),
                pa.ListArray.from_arrays(ends, pa.array(pair[key % max(1, len(pair))])),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    return Aligner(a, b)


def _aligned(batches: Iterator[pa.RecordBatch], a: str, b: bytes) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4_000_000):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *_aligner(a, b).align(batch["text"])],
                                         names=[field.split()[0] for field in _ALIGNED.split(", ")])


def _rated(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each document's links, as far as their pairs are at hand, and list the others."""
    for batch in batches:
        own, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy()))
        at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
        here = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
        total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values))[ends]))
        rest = pa.array(np.append(0, np.cumsum(~here))[ends], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["row"], total(np.where(here, times * best[at], 0) if len(pairs) else times * 0),
             total(np.where(here, times * counts[at], 0) if len(pairs) else times * 0),
             pa.ListArray.from_arrays(rest, pa.array(own[~here])), pa.ListArray.from_arrays(rest, pa.array(times[~here]))],
            names=["row", "n_best", "count_sum", "pairs", "times"])


def align_tokens(docs: DataFrame, a: str, b: bytes, most_sent: int = MOST_SENT) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: how its tokens by ``a`` and by ``b`` go together.

    ``a`` is the content of a byte-level BPE tokenizer's .json file, ``b`` that of a sentencepiece model. A space is put
    before every text, and special tokens are plain text. Columns: ``doc_id``; ``n_a``, ``n_b`` and ``n_groups``;
    ``n_links``, pairs of tokens that have bytes in common; ``n_best``, links whose pair is the most frequent one of its
    token of ``b`` in all of ``docs``; ``count_sum``, how often the corpus has each link's pair, added up; and
    ``groups_sha256``, a checksum of the groups as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not given back by
    their tokens have no tokens. Rows may repeat or lack an id.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "alignment")
    shared = spark.sparkContext.broadcast((a, b))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(lambda batches: _aligned(batches, *shared.value), _ALIGNED) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")

    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = linked.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    counts.withColumn("b", F.col("pair").bitwiseAND(2 ** 32 - 1)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))

    sent = counts.orderBy(F.desc("count"), "pair").limit(most_sent).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([sent[name].to_numpy() for name in ("pair", "count", "best")])
    aligned.select("row", "pairs", "times").mapInArrow(
        lambda batches: _rated(batches, *known.value),
        "row long, n_best long, count_sum long, pairs array<long>, times array<long>").write.parquet(f"{path}/rated")
    rated = spark.read.parquet(f"{path}/rated")
    others = rated.where(F.size("pairs") > 0).select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair") \
        .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"),
                            F.sum(F.col("times") * F.col("count")).alias("more_count"))
    return aligned.join(rated.select("row", "n_best", "count_sum"), "row").join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual their pairs of tokens are.

    ``tokenizers`` is the folder of the tokenizer files; it defaults to the environment variable TOKENIZER_DIR.
    """
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_text("byte_bpe_50k.json", tokenizers), model)
