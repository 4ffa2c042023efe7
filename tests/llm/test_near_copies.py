"""Near copies against a plain comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from tests.llm.checks import grouped_by_hand
from trendreport.llm.near_copies import near_copies, without_near_copies

SCHEMA = "doc_id long, text string, node string"


@pytest.mark.parametrize("size", [2, 5])
def test_matches_comparing_all_pairs(spark, size):
    pick = random.Random(size)
    bases = [[f"w{pick.randrange(400)}" for _ in range(n)] for n in (9, 60, 200, 1500)]
    rows = []
    for doc in range(260):
        words = list(pick.choice(bases))
        for _ in range(pick.randrange(0, 2 + len(words) // 18)):
            words[pick.randrange(len(words))] = pick.choice(["new", "Neu", "é", f"x{doc}"])
        rows.append((doc * 3, " ".join(words)))
    rows += [(1, None), (2, ""), (4, " \n"), (5, "One"), (7, "one"), (8, "one two"), (10, "\tONE  two "), (11, "z " * 5000)]
    pick.shuffle(rows)
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in near_copies(df, size).drop("text_key").collect())
    assert got == [(*row, row[0] == row[2]) for row in grouped_by_hand(rows, size, percent=80)]


def test_a_row_of_each_group_stays_whole(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(9, text, "a"), (3, text + " more", "b"), (None, text, "c"), (4, "something else", "d"), (None, "no id", "e"),
            (5, None, "f")]
    kept = without_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(kept.collect(), key=lambda r: r.node) == [r for r in map(tuple, rows) if r[2] in "bdef"]
    assert without_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
