"""Benchmark passages against a plain search for every window, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from trendreport.llm.benchmark_leaks import with_benchmark_hits


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window):
    patterns = []
    for item, text in items:
        own = words(text)
        n = min(window, len(own))
        patterns += [(str(item), own[i:i + n]) for i in range(len(own) - n + 1) if n]
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, pattern in patterns:
            for i in range(len(own) - len(pattern) + 1):
                if own[i:i + len(pattern)] == pattern:
                    hit.update(range(i, i + len(pattern)))
                    found.add(item)
        out.append((doc, len(own), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [300, 32_000_000])
def test_matches_searching_every_window(spark, block_bytes):
    pick = random.Random(3)
    run = lambda n: [pick.choice(["a", "B", "é", "the", "x9"]) + str(pick.randrange(3)) for _ in range(n)]
    items = [(i, " ".join(run(n))) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 14, 14, 30])]
    items += [(20, None), (21, " ,; "), (22, items[7][1]), (23, "one-two. THREE")]
    docs = []
    for doc in range(150):
        own = run(pick.randrange(1, 40))
        for _ in range(pick.randrange(3)):
            passage = words(pick.choice(items)[1])
            at, cut = pick.randrange(len(own) + 1), pick.randrange(3)
            own[at:at] = passage[cut:]
        docs.append((doc, "".join(word + pick.choice([" ", ", ", "\n", "-"]) for word in own)))
    docs += [(500, None), (501, ""), (502, "One two/three"), (503, "é0 " * 3000)]
    df = spark.createDataFrame([(*doc, "clash") for doc in docs], "doc_id long, text string, n_hit string").repartition(4)
    got = with_benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string"), 5, block_bytes)
    assert sorted((r.row.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == by_hand(docs, items, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some text")], "item_id string, text string")
    assert with_benchmark_hits(docs.limit(0), items).count() == 0
    assert with_benchmark_hits(docs, items.limit(0)).first().n_hit == 0
    assert with_benchmark_hits(docs, items).first()["items"] == ["a"]
