"""Exact copies against SQL and on odd rows made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests.llm.checks import assert_same_rows
from trendreport.llm.exact_copies import DOCUMENTS_WITH_COPIES_SQL, documents_with_copies, exact_copies


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_same_rows(documents_with_copies(spark, folder), folder, DOCUMENTS_WITH_COPIES_SQL, "documents")


@pytest.mark.parametrize("fan_in, rounds", [(2, 3), (5, 1)])
def test_groups_over_several_rounds(spark, fan_in, rounds):
    texts = [f"text {i % 7}" if i % 3 else "same\n\n text" for i in range(600)] + [None, "", " ", "  ", "x" * 300_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                               "doc_id long, text string, keep_id string").repartition(13)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["" if t is None else " " if t.isspace() else " ".join(t.split())].append(i)
    want = sorted((i, g[0], len(g), i == g[0]) for g in groups.values() for i in g)
    assert sorted(tuple(r)[:4] for r in exact_copies(df, fan_in, rounds).collect()) == want
    assert exact_copies(df.limit(0)).count() == 0


def test_rows_without_an_id_come_last(spark):
    df = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b"), (7, "c"), (7, "c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(df).collect())
    assert got == [(0, 0, 1, True), (0, 5, 2, False), (5, 5, 2, True), (7, 7, 2, True), (7, 7, 2, True)]


def test_partitions_of_many_batches(spark):
    df = spark.range(0, 25_000, 1, 1).selectExpr("id AS doc_id", "CAST(id % 12000 AS string) AS text")
    got = exact_copies(df).selectExpr("count(*)", "count_if(kept)", "sum(group_size)", "count_if(keep_id = doc_id % 12000)").first()
    assert tuple(got) == (25_000, 12_000, 1_000 * 9 + 11_000 * 4, 25_000)
