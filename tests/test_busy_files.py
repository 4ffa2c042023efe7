"""Reports of files with more lines than usual: every line is in them."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from trendreport.functions.kinds import CAR, HOME, POOL
from trendreport.plans import assets, runs
from trendreport.sources.tables import MonitorTables

LINES = 100_001


@pytest.fixture()
def busy_tables(spark):
    """One file of each kind, each with over 100,000 lines in two years, made up for the tests."""
    lines = {}
    for asset_id, kind in enumerate((HOME, CAR, POOL)):
        cells = [F.lit("x").alias(c) for c in kind.columns[2:]]
        lines[kind.name] = spark.range(LINES).select(
            F.lit(asset_id).cast("long").alias("asset_id"), (2019 + F.col("id") % 2).cast("string").alias(kind.period_column),
            F.col("id").cast("string").alias(kind.columns[1]), *cells, F.lit(dt.datetime(2026, 5, 1)).cast("timestamp_ntz").alias("delivered_at"))
    named = spark.range(3).select(F.col("id").alias("asset_id"), F.concat(F.lit("hdfs://nn/f"), "id").alias("file_url"),
                                  F.lit("CSV").alias("file_format"))
    return MonitorTables(assets=named, runs=None, **lines)


def assert_whole(report: str, name: str, second_column: str) -> None:
    records = json.loads(report)[name]
    assert [r["Year"] for r in records] == ["2019"] * (LINES // 2 + 1) + ["2020"] * (LINES // 2)
    assert {r[second_column] for r in records} == set(map(str, range(LINES)))


def test_car_loan_reports_hold_every_line(busy_tables):
    assert_whole(assets.asset_reports(busy_tables, CAR).first().report, "f1", "Count")


def test_home_loan_reports_hold_every_line(busy_tables):
    assert_whole(assets.asset_reports(busy_tables, HOME).first().report, "f0", "Count")


def test_pool_reports_hold_every_line(busy_tables):
    assert_whole(assets.asset_reports(busy_tables, POOL).first().report, "f2", POOL.labels[1])


@pytest.fixture()
def busy_runs(spark, busy_tables):
    """The same tables with three runs made up for the tests; the last one replaces the report of the first."""
    requests = [(1, dt.datetime(2026, 6, 1), "score", "2018", "/out", "/report", [1, 2, 0]),
                (2, dt.datetime(2026, 4, 1), "score", "2018", "/out", "/early", [1]),
                (3, dt.datetime(2026, 7, 1), "metrics", "2018", "/out", "/report", [0])]
    busy_tables.runs = spark.createDataFrame(requests, "run_id long, requested_at timestamp_ntz, entry string, start_date string, "
                                                       "output_dir string, output_url string, input_ids array<long>")
    return busy_tables


def test_runs_report_every_line_of_busy_files(busy_runs):
    whole, before_delivery, _ = runs.reports(busy_runs, runs.accepted_inputs(busy_runs), as_of=True).orderBy("run_id").collect()
    for name, column in (("f1", "Count"), ("f2", POOL.labels[1]), ("f0", "Count")):
        assert_whole(whole.report, name, column)
    assert json.loads(before_delivery.report)["f1"] == []
