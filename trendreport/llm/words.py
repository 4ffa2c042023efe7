"""Words of a batch of texts as numpy arrays, hashed all at once.

A batch of texts is one run of UTF-8 bytes. Words are runs of bytes that are not separators, so their limits come
from one table lookup per byte, and every later step (word hashes, hashes of n consecutive words) is an array
operation over the whole batch. Separators are ASCII, so a multi-byte character is never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Bytes between words: the space, and tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte except digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

# Words of up to this many bytes are hashed eight bytes at a time; longer ones are rare and hashed one by one.
_LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.isin(np.arange(256), [0x20, 0x0A])
_WHITE = np.isin(np.arange(256), [*SPACES, *range(0x1C, 0x20)])
# The byte before the last one of every white space character outside ASCII; some other characters have it as well.
_MAYBE_WHITE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch: word ``i`` is ``data[start[i]:end[i]]``; text ``d`` has words ``first[d]`` to ``first[d+1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def spans(self, n: int) -> np.ndarray:
        """First word of every run of ``n`` consecutive words that stays within one text, in order."""
        at = np.arange(max(0, len(self.start) - n + 1))
        text = self.text
        return at[text[at] == text[at + n - 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and each text's offset in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = inside[data]
    before, after = np.append(False, word), np.append(word, False)
    before[offsets] = after[offsets] = False  # words end where their text ends
    start = np.flatnonzero(word & ~before[:-1])
    end = np.flatnonzero(word & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space or line feed that follows anything but white space.

    Returns all pieces, as bytes, and for each text the index of its first one. The pieces of a text make up the text.
    """
    data, offsets = text_bytes(texts)
    before, last = np.append(np.zeros(2, np.uint8), data)[:-2], np.append(np.zeros(1, np.uint8), data)[:-1]
    cut = _BREAKS[data] & ~_WHITE[last] & ~((last >= 0x80) & _MAYBE_WHITE[before])
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    start = np.flatnonzero(cut)
    limits = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, limits, pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(start, offsets)


def ends_in_word(piece: bytes) -> bool:
    """Whether a piece ends in anything but white space, so that :func:`cut_at_spaces` may cut after it."""
    return piece[-1] > 0x20 if piece[-1] < 0x80 else not _MAYBE_WHITE[piece[-2]]


def byte_strings(values: pa.Array) -> list[bytes]:
    """The values of a large binary array without nulls, much faster than Arrow's own conversion."""
    _, offsets, data = values.buffers()
    limits = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset).tolist() if len(values) else [0]
    data = data.to_pybytes() if data is not None else b""
    return [data[a:b] for a, b in zip(limits, limits[1:])]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    size = words.end - words.start
    padded = np.zeros(len(words.data) // 8 * 8 + 24, np.uint8)
    padded[:len(words.data)] = words.data
    aligned = padded.view("<u8")
    hashes = mixed(size.astype(np.uint64) + _BASE)

    def eight_bytes(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        shift = ((at & 7) << 3).astype(np.uint64)
        low = aligned[at >> 3] >> shift
        high = (aligned[(at >> 3) + 1] << (np.uint64(63) - shift)) << np.uint64(1)
        return (low | high) & _MASK[np.minimum(left, 8)]

    hashes = mixed(hashes ^ eight_bytes(words.start, size))
    for done in range(8, _LONG_WORD, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            break
        hashes[more] = mixed(hashes[more] ^ eight_bytes(words.start[more] + done, size[more] - done))
    for i in np.flatnonzero(size > _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.start[i]:words.end[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, "<u8")[0]
    return hashes


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The polynomial (Rabin-Karp) hash of every ``n`` consecutive values.

    The hash of a long run is built from the hashes of its two parts, doubling the width each time, so the cost is
    a few array operations whatever ``n`` is.
    """
    base, width, part = int(_BASE), 1, hashes
    done, result = 0, None
    while True:
        if n & width:
            if result is None:
                result = part
            else:
                size = max(0, len(part) - done)
                result = result[:size] * np.uint64(base) + part[done:]
            done += width
        if done == n:
            return mixed(result[:max(0, len(hashes) - n + 1)])
        part = part[:max(0, len(part) - width)] * np.uint64(base) + part[width:]
        base, width = base * base % 2**64, width * 2


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of ``size`` words of every text as hashes, and each text's first one.

    A text of fewer words, but not none, has all its words as one run.
    """
    words = split_words(texts, lower=True)
    hashes, n = hash_words(words), words.per_text
    at = words.spans(size)
    runs, text = [hash_runs(hashes, size)[at]], [words.text[at]]
    for fewer in range(1, size):
        short = np.flatnonzero(n == fewer)
        if len(short):
            runs.append(mixed(hash_runs(hashes, fewer)[words.first[short]] + np.uint64(fewer)))
            text.append(short)
    runs, text = np.concatenate(runs), np.concatenate(text)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``max_bytes`` of text, or one longer text; no row is lost."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = (np.cumsum(size) - size) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def with_text_columns(docs: DataFrame, added: str, make: Callable[[pa.Array, pa.RecordBatch], list[pa.Array]],
                      again: bool = False) -> DataFrame:
    """Every row of ``docs`` as the column ``row``, and the columns ``added`` that ``make`` computes from its texts.

    Rows stay whole inside ``row``, so their columns may have any names, those of added columns included. With
    ``again``, ``docs`` is an earlier result: ``make`` then also sees the columns added before, which the new ones replace.
    """
    rows = docs if again else docs.select(F.struct("*").alias("row"))
    fields = _parse_datatype_string(added).fields
    schema = StructType([StructField("row", rows.schema["row"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (batch.append_column("text", pc.struct_field(batch["row"], "text")) for batch in batches)
        for piece in slices(with_text, "text"):
            yield pa.RecordBatch.from_arrays([piece["row"], *make(piece["text"], piece)],
                                             names=["row", *(f.name for f in fields)])

    return rows.mapInArrow(run, schema)
