"""Removing passages that an earlier document already holds.

Every run of ``window`` consecutive words gets a Rabin-Karp hash. A word goes if it lies in a run whose words also
start in a document with a smaller id; overlapping runs merge into maximal removal intervals.

All runs of all documents have to meet their equals, which as single rows would be several times the corpus. So:

- Neighbouring runs travel together. The smallest hash of a few words inside a run depends on the run's words alone,
  so equal runs have equal smallest hashes, and about twenty neighbours share one. That hash is the shuffle key of
  one row that packs their run hashes.
- Runs repeated inside one batch are settled there. Only the copy in the batch's first document is sent, so a
  passage that a third of all documents share costs a row per batch, not a row per document.
- A short line that many documents hold among other words is the smallest hash of very many different runs. Such
  hashes are found by a count beforehand, and their runs travel one by one, each under a hash of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendreport.llm.words import hash_runs, hash_words, mixed, slices, split_words

_PACKED = "run_key long, doc_id long, text_key int, first int, until int, runs binary"
_COUNTS = "run_key long, n long"
_INTERVALS = "doc_id long, text_key int, first int, until int"
# Six bytes of a run's hash travel; the 64-bit key, a hash of other words of the run, has to be equal as well.
_HASH_BYTES = 6
#: Most runs that travel under one shuffle key, unless they are equal.
MOST_RUNS = 1_000_000


def _text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.hash(text)


def _smallest_within(hashes: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    width = 1
    while width * 2 <= n:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:len(hashes) - (n - width)], hashes[n - width:]) if n > width else hashes


def _merged(at: np.ndarray, group: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs that start at the words ``at`` of their ``group``, both in order, into maximal intervals."""
    new = np.ones(len(at), bool)
    new[1:] = (group[1:] != group[:-1]) | (at[1:] > at[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return group[first], at[first], at[last] + window


def _run_keys(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every run of words: the smallest hash of a few words inside it."""
    part = max(1, window // 5)
    return _smallest_within(hash_runs(hashes, part), window - part + 1)


def _counted_keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        at = words.spans(window) if len(words.start) >= window else ()
        if len(at):
            keys, n = np.unique(_run_keys(hash_words(words), window)[at], return_counts=True)
            yield _batch(_COUNTS, keys.view(np.int64), n)


def _packed_runs(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of packed run hashes, and (with null ``runs``) the intervals that the batch itself settles.

    Runs whose key is one of ``crowded`` get keys of their own.
    """
    for batch in slices(batches, "text"):
        batch = batch.sort_by("doc_id")
        ids, text_keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        words = split_words(batch["text"])
        if len(words.start) < window:
            continue
        hashes = hash_words(words)
        at = words.spans(window)
        if not len(at):
            continue
        runs = hash_runs(hashes, window)[at]
        keys = _run_keys(hashes, window)[at]
        keys = np.where(np.isin(keys, crowded), mixed(runs ^ mixed(keys)), keys)
        text = words.text[at]
        inside = at - words.first[text]

        order = np.argsort(runs, kind="stable")
        new = np.append(True, runs[order][1:] != runs[order][:-1])
        holder = np.empty(len(runs), np.int64)
        holder[order] = text[order[new]][np.cumsum(new) - 1]
        settled = ids[holder] < ids[text]

        row = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))
        begin = np.flatnonzero(row)
        open_ = np.add.reduceat(~settled, begin) > 0
        size = np.diff(np.append(begin, len(runs)))
        sent = np.repeat(open_, size)
        offsets = np.append(0, np.cumsum(size[open_] * _HASH_BYTES)).astype(np.int32)
        packed = np.ascontiguousarray(runs[sent].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
        begin = begin[open_]
        blobs = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        yield _batch(_PACKED, keys[begin].view(np.int64), ids[text[begin]], text_keys[text[begin]], inside[begin],
                     inside[begin] + size[open_], blobs)

        group, first, until = _merged(inside[settled], text[settled], window)
        if len(group):
            yield _batch(_PACKED, mixed(first.astype(np.uint64) + ids[group].view(np.uint64)).view(np.int64), ids[group],
                         text_keys[group], first, until, pa.nulls(len(group), pa.binary()))


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c).cast(f.type)
                                       for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _repeated_intervals(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Compare packed runs, which come sorted by key and document; a key's rows may span batches.

    Of a key that goes on in the next batch, only each different run's hash and first document are held.
    """
    held_key, held_runs, held_ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        known = batch.filter(batch["runs"].is_null())
        if known.num_rows:
            yield known.select(["doc_id", "text_key", "first", "until"])
        batch = batch.filter(batch["runs"].is_valid())
        if not batch.num_rows:
            continue
        keys = batch["run_key"].to_numpy()
        last_key = keys[-1]
        if held_key != keys[0]:
            held_runs, held_ids = held_runs[:0], held_ids[:0]
        # Keys with a single row have nothing to meet, unless more of their rows came before or may follow.
        same = keys[1:] == keys[:-1]
        kept = np.append(same, True) | np.append(len(held_runs) > 0, same)
        batch, keys = batch.filter(pa.array(kept)), keys[kept]
        ids, first = batch["doc_id"].to_numpy(), batch["first"].to_numpy()
        size = batch["until"].to_numpy() - first
        blobs = batch["runs"].combine_chunks() if isinstance(batch["runs"], pa.ChunkedArray) else batch["runs"]
        packed = np.frombuffer(b"".join(blobs.to_pylist()), np.uint8).reshape(-1, _HASH_BYTES)
        runs = np.zeros((len(packed), 8), np.uint8)
        runs[:, :_HASH_BYTES] = packed
        row = np.repeat(np.arange(len(keys)), size)
        runs = runs.view("<u8").ravel() ^ mixed(keys.view(np.uint64))[row]
        at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row]

        every, every_id = np.append(held_runs, runs), np.append(held_ids, ids[row])
        order = np.argsort(every, kind="stable")
        new = np.append(True, every[order][1:] != every[order][:-1])
        first_id = np.minimum.reduceat(every_id[order], np.flatnonzero(new))
        smallest = np.empty(len(every), np.int64)
        smallest[order] = first_id[np.cumsum(new) - 1]
        repeated = smallest[len(held_runs):] < ids[row]
        group, begin, until = _merged(at[repeated], row[repeated], window)
        if len(group):
            yield _batch(_INTERVALS, ids[group], batch["text_key"].to_numpy()[group], begin, until)

        open_ = np.append(np.full(len(held_runs), held_key == last_key), keys[row] == last_key)[order[new]]
        held_key, held_runs, held_ids = last_key, every[order[new]][open_], first_id[open_]


def packed_runs(docs: DataFrame, window: int, most_runs: int = MOST_RUNS) -> DataFrame:
    """All runs of ``docs(doc_id, text_key, text)``, packed under keys that equal runs share.

    Different runs share a key only if it has at most ``most_runs`` in all. The keys with more, which are collected, are
    at most one for every ``most_runs`` words of the corpus.
    """
    counts = docs.select("text").mapInArrow(lambda batches: _counted_keys(batches, window), _COUNTS)
    crowded = counts.groupBy("run_key").agg(F.sum("n").alias("n")).where(F.col("n") > most_runs).select("run_key").collect()
    keys = np.array([r.run_key for r in crowded], np.int64).view(np.uint64)
    return docs.mapInArrow(lambda batches: _packed_runs(batches, window, keys), _PACKED)


def repeated_intervals(docs: DataFrame, window: int = 50, most_runs: int = MOST_RUNS) -> DataFrame:
    """Word intervals ``[first, until)`` of ``docs(doc_id, text)`` that repeat a document with a smaller id.

    Intervals of one document may touch or overlap. Rows without an id or text have none. Documents with the same id
    are never compared with each other.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), "text")
    return packed_runs(known, window, most_runs).repartition("run_key").sortWithinPartitions("run_key", "doc_id") \
        .mapInArrow(lambda batches: _repeated_intervals(batches, window), _INTERVALS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        change = np.zeros(len(words.start) + 1, np.int64)
        for text, cuts in enumerate(batch["cuts"].to_pylist()):
            for cut in cuts or ():
                change[words.first[text] + cut["first"]] += 1
                change[words.first[text] + cut["until"]] -= 1
        kept = np.cumsum(change[:-1]) == 0
        # Each kept word with one more byte, a space, is the text that stays; its last space is left out.
        size = words.end[kept] - words.start[kept] + 1
        after = np.cumsum(size)
        data = np.append(words.data, np.uint8(0))[np.arange(after[-1] if len(after) else 0)
                                                  + np.repeat(words.start[kept] - after + size, size)]
        data[after - 1] = 0x20
        n_kept = np.append(0, np.cumsum(kept))[words.first]
        until = np.append(0, after)[n_kept]
        texts = pa.array([data[a:max(a, b - 1)].tobytes() for a, b in zip(until, until[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in batch.schema.names if c not in ("text", "cuts")], pa.array(words.per_text),
             pa.array(words.per_text - np.diff(n_kept)), texts.cast(pa.string())],
            names=[*[c for c in batch.schema.names if c not in ("text", "cuts")], "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, most_runs: int = MOST_RUNS) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, n_removed, kept_text``.

    ``kept_text`` holds the words that stay, joined by one space. A null text has no words and gives an empty one. A
    row without an id stays whole. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), "text")
    cuts = repeated_intervals(docs, window, most_runs).groupBy("doc_id", "text_key") \
        .agg(F.collect_list(F.struct("first", "until")).alias("cuts"))
    return rows.join(cuts, ["doc_id", "text_key"], "left").select("doc_id", "text", "cuts") \
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Every document with its words counted, repeated passages of 50 words or more cut, and the rest hashed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
