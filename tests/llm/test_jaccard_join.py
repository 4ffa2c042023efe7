"""Groups of similar texts against a plain comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.checks import grouped_by_hand
from trendreport.llm import jaccard_join
from trendreport.llm.jaccard_join import jaccard_components, light_up_to

SCHEMA = "doc_id long, text string, node string"


def made_up(lengths, copies, seed, most_changes):
    """Copies of a few texts of given lengths, each with words changed, added or dropped at some places."""
    pick = random.Random(seed)
    bases = [[f"w{pick.randrange(300)}" for _ in range(n)] for n in lengths]
    rows = []
    for doc in range(copies):
        words = list(pick.choice(bases))
        for _ in range(pick.randrange(0, 2 + most_changes * len(words) // 100)):
            at = pick.randrange(len(words) + 1)
            words[at:at + pick.randrange(2)] = pick.choice([[], ["new"], ["Neu", "é"], [f"x{doc}"]])
        rows.append((doc * 3, " ".join(words)))
    return rows


@pytest.mark.parametrize("light", [None, 0, 35])
def test_matches_comparing_all_pairs(spark, monkeypatch, light):
    if light is not None:  # otherwise the cost decides
        monkeypatch.setattr(jaccard_join, "light_up_to", lambda sizes, percent: light)
    rows = made_up((9, 12, 13, 22, 30, 34, 38, 60, 200, 900), 330, 5, 4)
    rows += [(1, None), (2, ""), (4, " \n"), (5, "One"), (7, "one"), (8, "one two"), (10, "\tONE  two "), (11, "z " * 5000)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in jaccard_components(df).collect())
    expected = grouped_by_hand(rows, 3, percent=90)
    assert len({row[2] for row in expected}) < len(rows) - 100  # there is something to find
    assert got == expected


def test_other_sizes_and_limits(spark):
    rows = made_up((10, 15, 40, 150), 200, 9, 12)
    df = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    assert sorted(map(tuple, jaccard_components(df, size=1, percent=75).collect())) == grouped_by_hand(rows, 1, percent=75)


def test_rows_without_an_id_take_part_but_name_no_component(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(9, text), (None, text + " more"), (7, text + " less"), (None, "alone here"), (9, "something else"), (None, None)]
    got = jaccard_components(spark.createDataFrame([(*row, None) for row in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(9, 98, 7), (None, 99, 7), (7, 99, 7), (None, 1, None), (9, 1, 9), (None, 0, None)], key=str)
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_sets_are_stored_in_small_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard_join, "fresh_folder", lambda spark, purpose: f"{scratch}/{purpose}")
    texts = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 5000), i -> concat(id, 'x', i))) AS text")
    assert jaccard_components(texts).where("component_id = doc_id AND n_shingles = 4998").count() == 400
    files = [pq.ParquetFile(file).metadata for file in Path(scratch, "jaccard-join/sets").glob("*.parquet")]
    sizes = [file.row_group(i).total_byte_size for file in files for i in range(file.num_row_groups)]
    assert sum(sizes) > 15_000_000 and max(sizes) < 9_000_000


def test_cost_sets_the_boundary():
    assert light_up_to({}, 90) == 0
    assert 10 <= light_up_to({n: 100 for n in range(1, 41)}, 90) < 30  # from 30 on, a set has thousands of subsets
    assert light_up_to({35: 100}, 90) < 32  # in lists only
