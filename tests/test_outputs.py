"""Run validation, the files runs leave behind, incremental report refreshes and the section-size guard."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.made_up import RUNS, figure_lines, write_tables
from trendreport.functions.kinds import HOME
from trendreport.functions.rows import ROWS, collect_rows
from trendreport.operators.quality import section_sizes
from trendreport.plans import assets, runs
from trendreport.sources import outputs
from trendreport.sources.tables import load_tables


@pytest.fixture()
def tables_folder(scratch):
    folder = os.path.join(scratch, "tables")
    write_tables(folder, figure_lines(seed=13))
    return folder


def test_each_run_gets_its_first_refusal_reason(spark, tables_folder):
    got = {r["run_id"]: (r["accepted"], r["reason"]) for r in runs.run_validation(spark, tables_folder).collect()}
    want = {r[0]: (r[7] is None, r[7]) for r in RUNS}
    assert got == want


def _files(folder, pattern):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def _names(folder):
    """All files below a folder, by their path in it."""
    return sorted(os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names)


def test_an_over_size_section_fails_and_names_the_asset(spark, tables_folder):
    t = load_tables(spark, tables_folder)
    over = [r.asset_id for r in section_sizes(t.file_lines(HOME), "2018", 3).where("over_limit").collect()]
    readable = {r.asset_id for r in assets.catalog(t).where("readable").collect()}
    with pytest.raises(ValueError) as error:
        assets.asset_reports(t, HOME, max_rows=3)
    assert over and all((f"asset_id {a} " in str(error.value)) == (a in readable) for a in over)


def test_sections_hold_every_line(spark):
    lines = spark.range(100_001).select(F.lit(7).alias("asset_id"), F.lit("2020").alias("Year"), F.col("id").cast("string").alias("Count"))
    assert collect_rows(lines, ["Year", "Count"], by=["asset_id"]).select(F.size(ROWS)).first()[0] == 100_001


def test_first_lines_are_read_from_the_named_files_alone(spark, scratch):
    # Made up: a long file, a header alone, and a file that nobody asks for.
    for name, text in (("a/part-1.csv", "Year,é\n" + "2020,1\n" * 10_000), ("b c/part-2.csv", "Year,Note\n"), ("b c/part-3.csv", "other\n")):
        os.makedirs(os.path.dirname(path := f"{scratch}/files/{name}"), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    wanted = spark.createDataFrame([(7, "a/part-1.csv"), (8, "b c/part-2.csv")], "id long, path string")
    found = outputs.read_first_lines(wanted, f"{scratch}/files").orderBy("id").collect()
    assert [(r.id, r.header, r.more) for r in found] == [(7, "Year,é", True), (8, "Year,Note", False)]
