"""Token alignment against both libraries on whole texts, with groups and links found by comparing every end."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendreport.llm.token_alignment import align_tokens, byte_letters, shared_groups
from trendreport.llm.tokenizer_files import tokenizer_text

FOLDER = Path(os.environ["TOKENIZER_DIR"])
LETTERS = byte_letters()


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))


def by_hand(tokenizers, text):
    """A text's ids by both, its groups as text, and its links; None without tokens."""
    if not text:
        return None
    a, b = tokenizers
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(LETTERS[letter] for letter in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return None
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a_ids[i:k])) + "|" + ",".join(map(str, b_ids[j:m])))
        i, j = k, m
    links = [(x, y) for x, own, end in zip(a_ids, a_bytes, a_ends) for y, other, stop in zip(b_ids, b_bytes, b_ends)
             if end - len(own) < stop and stop - len(other) < end]
    return a_ids, b_ids, groups, links


def made_up():
    """Odd texts: white space of all kinds, other scripts, special tokens, a sign that stands for a space, junk."""
    pick = random.Random(3)
    parts = ["the", "Überraschung", "don't", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\x85", "\x1c", "é",
             "é", "日本語", "Привет", "😀👍🏽", "<|endoftext|>", "<s>", "<0x41>", "1234567", "...", ");", "a" * 50, "\x00",
             "ſ", "’s", "Ā", "ß", "İ"]
    texts = ["".join(pick.choice(parts) + pick.choice(["", " ", " "]) for _ in range(pick.randrange(1, 30))) for _ in range(400)]
    return texts + [None, "", " ", "\n", "  ", "a ", " a", "a \n b", "x▁y and more", "word " * 300, "word " * 300]


@pytest.mark.parametrize("most_sent", [1_000_000, 40, 0])
def test_equals_both_libraries_on_whole_texts(spark, tokenizers, most_sent):
    texts = made_up()
    rows = {i: by_hand(tokenizers, text) for i, text in enumerate(texts)}
    assert 2 < sum(row is None for row in rows.values()) < 20
    corpus = Counter(link for row in rows.values() if row for link in row[3])
    highest = Counter()
    for (_, y), n in corpus.items():
        highest[y] = max(highest[y], n)
    expected = []
    for i, row in rows.items():
        a, b, groups, links = row or ([], [], [], [])
        expected.append((i, len(a), len(b), len(groups), len(links), sum(corpus[link] == highest[link[1]] for link in links),
                         sum(corpus[link] for link in links),
                         hashlib.sha256(";".join(groups).encode()).hexdigest() if row else ""))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, pairs string")
    got = align_tokens(docs.repartition(5), tokenizer_text("byte_bpe_50k.json"), (FOLDER / "piece_bpe_32k.model").read_bytes(),
                       most_sent)
    assert sorted(map(tuple, got.collect())) == expected


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, tokenizer_text("byte_bpe_50k.json"), (FOLDER / "piece_bpe_32k.model").read_bytes()).count() == 0


def test_groups_lie_between_all_shared_ends():
    pick = random.Random(8)
    for _ in range(200):
        a, b = (sorted({*pick.sample(range(1, 60), pick.randrange(0, 40)), 60}) for _ in "ab")
        groups = shared_groups(np.array(a), np.array(b), np.array([0, len(a)]), np.array([0, len(b)]))
        assert [a[end - 1] for end in groups[:, 1]] == [b[end - 1] for end in groups[:, 3]] == sorted(set(a) & set(b))
        assert groups[0, 0] == groups[0, 2] == 0 and (groups[1:, [0, 2]] == groups[:-1, [1, 3]]).all()
