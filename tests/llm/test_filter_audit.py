"""Filter interactions against a walk through every order, one document after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from trendreport.llm.filter_audit import audit_orders, failure_counts, packed_outcomes

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(row: dict, rows: list[dict]) -> set[str]:
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = any((other["text"] or "") == text and (row["doc_id"] is None or other["doc_id"] < row["doc_id"])
               for other in rows if other["doc_id"] is not None)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copy}.items()
        if fails}


def audited(rows: list[dict], labels: dict[int, tuple]) -> Counter:
    """Every count that is not 0, by part, order, step and column."""
    counts = Counter()
    for row in rows:
        fails, part = failed_filters(row, rows), row["source"] or ""
        quality, toxic = labels.get(row["doc_id"], (None, None))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                removed = name in fails and not gone
                at = part, "".join(order), step
                counts[*at, "redundant"] += name in fails and gone
                gone |= removed
                counts[*at, "kept"] += not gone
                counts[*at, "removed"] += removed
                counts[*at, "unique_fails"] += fails == {name}
                counts[*at, "good_lost"] += removed and quality == 1
                counts[*at, "toxic_lost"] += removed and toxic == 1
                counts[part, name, "shapley"] += removed
    return counts


#: Made-up documents: long and short, repetitive, in capitals, with marks, copies within and across sources.
LONG = " ".join(f"word{i}" for i in range(220))
ROWS = [
    (1, LONG, "a"), (2, LONG, "b"), (3, LONG, "a"), (4, "same " * 300, "a"), (5, "same " * 300, None),
    (6, LONG + " # code", "b"), (7, LONG + " ABCDEFGHIJ" * 9, "b"), (8, None, "b"), (9, "", "a"), (10, "é Ü $", None),
    (11, LONG + "\x0bnew", "c"), (None, LONG, "c"), (12, "x y " * 150, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (4, 0, 1), (6, 1, 1), (7, 1, None), (10, None, 1), (99, 1, 1)]


@pytest.fixture(scope="module")
def result(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    return audit_orders(failure_counts(docs, labels), "ABCDE").collect()


def test_counts_equal_a_walk_through_every_order(result):
    expected = audited([dict(zip(("doc_id", "text", "source"), row)) for row in ROWS],
                       {doc_id: labels for doc_id, *labels in LABELS})
    assert len(result) == 4 * 600
    for row in result:
        at = row.part, row.filter_order, row.step
        name = row.filter_order[row.step - 1]
        for column in COLUMNS:
            want = expected[row.part, name, column] if column == "shapley" else expected[*at, column]
            assert row[column] == want, (at, column)


def test_large_counts_do_not_run_over(spark):
    counts = spark.createDataFrame([("a", 3, 1, 0, 2 ** 62), ("a", 1, 0, 0, 2 ** 62 - 1)],
                                   "part string, failed int, good int, toxic int, n long")
    rows = {(r.filter_order, r.step): r for r in audit_orders(counts, "AB").collect()}
    assert rows["AB", 1].removed == 2 ** 63 - 1 and rows["AB", 2].redundant == 2 ** 62
    assert rows["BA", 1].kept == 2 ** 62 - 1 and rows["BA", 1].good_lost == 2 ** 62


def test_without_documents_there_is_no_part(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_counts(docs, labels), "ABCDE").count() == 0


def test_one_integer_for_every_mask():
    assert len(packed_outcomes(5)) == 32 and len(set(packed_outcomes(5))) == 32
