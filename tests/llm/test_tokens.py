"""Token files and token counts against the tokenizers library, on real tables and on odd texts made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trendreport.llm import token_files
from trendreport.llm.token_counts import TokenCounter, count_tokens
from trendreport.llm.token_files import encoder, from_planes, read_token_files, to_planes, write_token_files
from trendreport.llm.tokenizer_files import tokenizer_text

ODD = ["", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a\n b", "a b  c", "It's we'll 'S", "x\x1cy \x1f z",
       "<|endoftext|>", "a<|endoftext|> b <|startoftext|>c", "aaaaaaa bbbb aaa", "é ́ İ ΣΑΣ ς", "日本語 と 🙂🙂 ٣٤",
       "1234 5.6e7 !!!! ?!", "\t\ttab\r\n\r\nend  ", "w" * 3000, "The the THE", "​ x　y\u0085z"]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("text").collect()
    return ODD + [r.text or "" for r in rows]


def test_word_by_word_encoding_gives_the_librarys_ids(texts):
    text = tokenizer_text("byte_bpe_50k.json")
    library, (ids, ends) = Tokenizer.from_str(text), encoder(text).encode(pa.array(texts))
    for t, a, b in zip(texts, [0, *ends], ends):
        assert ids[a:b].tolist() == library.encode(t, add_special_tokens=False).ids, repr(t[:50])


def test_merged_counts_equal_the_librarys(texts):
    text = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    got = TokenCounter(text, most=1000).count(texts)
    assert [(t[:30], n) for t, n in zip(texts, got)] == [(t[:30], n) for t, n in zip(texts, want)]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [1, 70_000, 2 ** 32 - 1], list(range(1001))])
def test_planes_give_ids_back(ids, bits):
    ids = np.array(ids, "<u4")
    assert from_planes(to_planes(ids, bits), len(ids), bits).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [1, 8])
def test_files_hold_every_document_in_order(spark, scratch, texts, bits):
    text = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    rows = [(5 * i + 1, t or None, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6)
    write_token_files(df, f"{scratch}/tokens", text, 2, bits)
    start, want = 0, []
    for doc_id, t, _ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(spark, f"{scratch}/tokens").collect()) == want
    sums = sorted(tuple(r) for r in read_token_files(spark, f"{scratch}/tokens", checksums=True).collect())
    assert sums == [(d, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, n, ids in want]


def test_documents_span_chunks_and_an_empty_table_gives_none(spark, scratch):
    assert token_files.CHUNK_IDS > token_files.BLOCK_IDS
    text = tokenizer_text("byte_bpe_50k.json")
    long = "word " * 300_000
    df = spark.createDataFrame([(i, long) for i in range(9)] + [(None, "no id")], "doc_id long, text string").coalesce(1)
    write_token_files(df, f"{scratch}/long", text, 2)
    rows = read_token_files(spark, f"{scratch}/long", checksums=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(9)]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    assert len({r.ids_crc32 for r in rows[1:]}) == 1
    write_token_files(df.limit(0), f"{scratch}/none", text, 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert count_tokens(df.limit(0), tokenizer_text("word_bpe_49k.json")).count() == 0
