"""Token ids of a corpus in compact files: bit planes or byte planes, each compressed on its own.

A token file set is a folder with two Parquet tables:

- ``chunks``: one row per chunk of whole documents, in ascending order of ids. Its token ids are cut into blocks of
  a fixed number of ids (the chunk's last one may be shorter). A block is transposed: plane ``p`` holds bit (or byte)
  ``p`` of every id, packed, and is compressed with zstandard. Planes above the highest bit in use are left out.
- ``index``: one row per chunk with its place: shard, documents, ids, and the number of ids before it.

Chunks are rows that Spark writes, so a lost task is simply run again, and any file system that Spark knows will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendreport.llm.tokenizer_files import load_tokenizer, tokenizer_text
from trendreport.llm.words import byte_strings, cut_at_spaces, slices
from trendreport.sources.outputs import fresh_folder

BLOCK_IDS = 65_536
CHUNK_IDS = 2_000_000
_CHUNK = ("shard int, chunk int, start_in_shard long, n_ids long, doc_ids array<long>, sizes array<long>, "
          "blocks array<struct<n_ids:int,planes:array<binary>>>")
_CHUNK_TYPE = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("start_in_shard", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])))])

# Between a letter and ASCII punctuation the pre-tokenizer always cuts.
_WORD_AND_REST = re.compile(rb"([ \n]?[A-Za-z\x80-\xff]*[A-Za-z])([!-/:-@\[-`{-~].*)", re.DOTALL)


class Encoder:
    """The library's ids of texts, as little-endian 32-bit integers.

    Byte-level tokenizers never join a word with the white space after it, so texts are cut there and each different
    piece is encoded once. New pieces are encoded as one long text with a special token between them, whose id then
    tells where each one ends. Other tokenizers get whole texts. Up to about ``most`` pieces are remembered.
    """

    def __init__(self, text: str, most: int = 600_000):
        self.tokenizer, self.pieces, self.most = load_tokenizer(text), {}, most
        added = self.tokenizer.get_added_tokens_decoder()
        self.between, self.between_id = next(((t.content, i) for i, t in added.items() if t.special), (None, None))
        self.by_piece = (
            self.between is not None and self.tokenizer.normalizer is None
            and not any(re.search(r"\s", t.content) or t.lstrip or t.rstrip or t.single_word for t in added.values())
            and re.match(r"ByteLevel\(add_prefix_space=False, trim_offsets=\w+, use_regex=True\)$",
                         str(self.tokenizer.pre_tokenizer)) is not None)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of new pieces."""
        between = self.between.encode()
        self.pieces.update((piece, self._ids(piece.decode()).tobytes()) for piece in new if between in piece)
        plain = [piece for piece in new if between not in piece]
        for a in range(0, len(plain), 2000):
            some = plain[a:a + 2000]
            ids = self._ids((between.join(some) + between).decode())
            ends = (np.flatnonzero(ids == self.between_id) * 4).tolist()
            data = ids.tobytes()
            self.pieces.update((piece, data[a:b]) for piece, a, b in zip(some, [0, *(e + 4 for e in ends)], ends))

    def _learn_parts(self, new: list[bytes]) -> None:
        """Remember new pieces by their parts: a word, and the punctuation and text after it."""
        cut = [(piece, *match.groups()) for piece in new if (match := _WORD_AND_REST.fullmatch(piece))]
        whole = set(new).difference(piece for piece, _, _ in cut)
        self._learn(whole.union(part for _, *parts in cut for part in parts) - self.pieces.keys())
        self.pieces.update((piece, self.pieces[word] + self.pieces[rest]) for piece, word, rest in cut)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and where each text's ids end. A null text has none."""
        if not self.by_piece:
            ids = [self._ids(text) for text in texts.fill_null("").to_pylist()]
            return np.concatenate([np.zeros(0, "<u4"), *ids]), np.cumsum([len(i) for i in ids], dtype=np.int64)
        if len(self.pieces) > self.most:
            self.pieces.clear()
        pieces, first = cut_at_spaces(texts)
        if not len(pieces):
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        coded = pieces.dictionary_encode()
        different = byte_strings(coded.dictionary)
        self._learn_parts([piece for piece in different if piece not in self.pieces])
        joined = pa.array([self.pieces[piece] for piece in different], pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        byte_ends = np.frombuffer(offsets, np.int64, len(joined) + 1)
        return np.frombuffer(data, "<u4", byte_ends[-1] // 4), byte_ends[first[1:]] // 4


@lru_cache(maxsize=1)
def encoder(text: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return Encoder(text)


def to_planes(ids: np.ndarray, bits: int = 1) -> list[bytes]:
    """Transpose ids into planes of 1 or 8 bits each, lowest first, and compress each plane."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = range(0, max(1, int(ids.max(initial=0)).bit_length()), bits)
    if bits == 8:
        return [compress((ids >> np.uint32(p)).astype(np.uint8).tobytes()) for p in planes]
    return [compress(np.packbits((ids >> np.uint32(p)).astype(np.uint8) & 1).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int, bits: int = 1) -> np.ndarray:
    """The ids that :func:`to_planes` was given, as unsigned 32-bit integers."""
    ids = np.zeros(n_ids, "<u4")
    decompress = zstandard.ZstdDecompressor().decompress
    for p, plane in enumerate(planes):
        values = np.frombuffer(decompress(plane), np.uint8)
        values = values if bits == 8 else np.unpackbits(values, count=n_ids)
        ids |= values.astype("<u4") << np.uint32(p * bits)
    return ids


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Encode documents, which come in order, and pack each chunk's ids."""
    encode = encoder(tokenizer).encode
    chunk = start = n_ids = 0
    doc_ids, sizes, parts = [], [], []

    def packed(shard: int) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        blocks = [{"n_ids": len(block), "planes": to_planes(block, bits)}
                  for block in (ids[a:a + BLOCK_IDS] for a in range(0, len(ids), BLOCK_IDS))]
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "chunk": chunk, "start_in_shard": start, "n_ids": len(ids), "doc_ids": doc_ids,
            "sizes": sizes, "blocks": blocks}], schema=_CHUNK_TYPE)

    shard = 0
    for batch in slices(batches, "text", 4_000_000):
        shard = batch["shard"][0].as_py()
        ids, ends = encode(batch["text"])
        ids = np.insert(ids, ends, end_id)
        ends = (ends + np.arange(1, len(ends) + 1)).tolist()
        for doc_id, a, b in zip(batch["doc_id"].to_pylist(), [0, *ends], ends):
            doc_ids.append(doc_id)
            sizes.append(b - a)
            parts.append(ids[a:b])
            n_ids += sizes[-1]
            if n_ids >= CHUNK_IDS:
                yield packed(shard)
                chunk, start, n_ids = chunk + 1, start + n_ids, 0
                doc_ids, sizes, parts = [], [], []
    if doc_ids:
        yield packed(shard)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: int = 8) -> None:
    """Encode ``docs(doc_id, text)`` in ascending order of ids and write a token file set to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer's .json file. ``end_id`` is added to every document; a null text has
    only that. Rows without an id come first. ``bits`` is the width of a plane: 1 or 8.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id())
    ordered.mapInArrow(lambda batches: _chunks(batches, shared.value, end_id, bits), _CHUNK) \
        .withColumn("plane_bits", F.lit(bits)).write.parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{path}/chunks")
    # One row per writing task: few, whatever the corpus holds.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    chunks.join(shards, "shard").select(
        "shard", "chunk", F.col("doc_ids")[0].alias("first_doc_id"), F.size("doc_ids").alias("n_docs"), "n_ids",
        (F.col("before") + F.col("start_in_shard")).alias("start")).write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch], checksums: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = batch.slice(row, 1).to_pylist()[0]
            ids = np.concatenate([from_planes(b["planes"], b["n_ids"], chunk["plane_bits"]) for b in chunk["blocks"]])
            ends = np.cumsum(chunk["sizes"])
            starts = ends - chunk["sizes"]
            if checksums:
                last = pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())
            else:
                last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts + chunk["before"] + chunk["start_in_shard"]),
                 pa.array(chunk["sizes"], pa.int64()), last],
                names=["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"])


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Per document of a token file set: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids before it. With ``checksums``, ``ids_crc32`` takes the place of ``ids``: the
    unsigned crc32 of the ids as little-endian 32-bit integers.
    """
    first = F.min_by(F.col("start"), F.col("chunk"))
    shards = spark.read.parquet(f"{path}/index").groupBy("shard").agg(first.alias("before"))
    chunks = spark.read.parquet(f"{path}/chunks").join(F.broadcast(shards), "shard")  # a row per writing task
    return chunks.mapInArrow(lambda batches: _documents(batches, checksums), "doc_id long, start long, n_tokens long, "
                             + ("ids_crc32 long" if checksums else "ids array<long>"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to files and read each one's place, length and checksum back from them."""
    return stored_tokens(spark, spark.read.parquet(f"{folder}/documents.parquet"))


def stored_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the tokens of ``docs`` to a new folder under the shared one and read them back as checksums."""
    path = fresh_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, checksums=True)
