"""Repeated passages against a plain comparison of all windows, on texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from trendreport.llm.repeated_passages import packed_runs, remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def by_hand(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    holders = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            holders[key] = min(doc, holders.get(key, doc))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if holders[tuple(w[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def test_matches_comparing_all_windows(spark):
    pick = random.Random(5)
    word = lambda: pick.choice(["a", "é", "on e", "word", "x" * 90, "B"]) + str(pick.randrange(9))
    passages = [[word() for _ in range(n)] for n in (6, 7, 12, 40)]
    rows = []
    for doc in range(120):
        words = [word() for _ in range(pick.randrange(0, 30))]
        for passage in pick.sample(passages, pick.randrange(0, 3)):
            at = pick.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((doc, "".join(w + pick.choice([" ", "\n", " \t "]) for w in words)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, rows[3][1]), (204, rows[3][1])]
    pick.shuffle(rows)
    for window in (1, 2, 6):
        df = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA).repartition(5)
        got = sorted(tuple(r) for r in remove_repeated_passages(df, window).collect())
        assert got == by_hand(rows, window)


def test_one_passage_in_most_documents_and_one_very_long_text(spark):
    shared = " ".join(f"s{i}" for i in range(50))
    rows = [(d, f"own{d} {shared} end{d}") for d in range(3000)] + [(9000, " ".join(f"w{i}" for i in range(200_000)))]
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(7)).collect()}
    assert got[0].n_removed == 0 and got[9000].n_removed == 0 and got[9000].n_words == 200_000
    assert all(got[d].kept_text == f"own{d} end{d}" for d in range(1, 3000))


def test_a_short_line_among_other_words_does_not_gather_their_runs(spark):
    pick = random.Random(7)
    own = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(25))
    rows = [(d, f"{own()} a line of ten words that very many documents hold {own()}") for d in range(400)]
    rows += [(1000 + d, f"{own()} {rows[d][1]}") for d in range(20)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(5)
    keyed = df.select("doc_id", F.hash("text").alias("text_key"), "text")
    largest = lambda most: packed_runs(keyed, 20, most).where("runs IS NOT NULL").groupBy("run_key") \
        .agg(F.sum(F.col("until") - F.col("first")).alias("n")).agg(F.max("n")).first()[0]
    assert largest(10**6) > 300 and largest(100) <= 100
    assert sorted(tuple(r) for r in remove_repeated_passages(df, 20, 100).collect()) == by_hand(rows, 20)


def test_rows_without_an_id_and_repeated_rows_stay_whole(spark):
    text = "one two three four"
    df = spark.createDataFrame([(None, text, None), (1, text, None), (1, text, None), (2, text, None)], SCHEMA)
    got = sorted(((r.doc_id or 0), r.n_removed) for r in remove_repeated_passages(df, 3).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 4)]
    assert remove_repeated_passages(df.limit(0), 3).count() == 0
