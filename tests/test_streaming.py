"""Streamed sections and late-line counts equal their batch forms, whatever the batch split or a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.made_up import figure_lines, split, write_assets, write_parts, write_tables
from trendreport.functions.kinds import HOME
from trendreport.functions.rows import ROWS
from trendreport.operators import sections
from trendreport.plans import assets, quality
from trendreport.streaming import figures


def _rows(df, *cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def _batch(spark, root, lines):
    folder = os.path.join(root, "batch")
    write_tables(folder, lines)
    return folder


def test_tables_do_not_depend_on_arrival_order_or_batches(spark, scratch):
    lines = figure_lines()
    batch = _batch(spark, scratch, lines)
    shuffled = list(lines["home"])
    random.Random(3).shuffle(shuffled)
    stream_folder = os.path.join(scratch, "stream")
    write_assets(stream_folder)
    write_parts(stream_folder, "home", split(shuffled, 5))
    rows = figures.stream_rows(spark, stream_folder, HOME, files_per_trigger=1, pattern="home_loan_figures-*.parquet")
    got = rows.select("asset_id", sections.table_section(F.col(ROWS), HOME.labels).alias("records"))
    want = assets.home_collect_records(spark, batch)
    assert _rows(got, "asset_id", "records") == _rows(want, "asset_id", "records")


def test_restart_resumes_without_losing_or_doubling_lines(spark, scratch):
    lines = figure_lines(seed=11)
    batch = _batch(spark, scratch, lines)
    parts = split(lines["home"], 4)
    stream_folder = os.path.join(scratch, "stream")
    state = os.path.join(scratch, "state")
    write_assets(stream_folder)
    write_parts(stream_folder, "home", parts[:2])
    figures.stream_rows(spark, stream_folder, HOME, files_per_trigger=1, pattern="home_loan_figures-*.parquet",
                        state_folder=state).collect()
    write_parts(stream_folder, "home", parts[2:], first=2)
    rows = figures.stream_rows(spark, stream_folder, HOME, files_per_trigger=1,
                               pattern="home_loan_figures-*.parquet", state_folder=state)
    got = rows.select("asset_id", sections.table_section(F.col(ROWS), HOME.labels).alias("records"))
    want = assets.home_collect_records(spark, batch)
    assert _rows(got, "asset_id", "records") == _rows(want, "asset_id", "records")


def test_band_bars_take_the_first_line_whatever_arrives_first(spark, scratch):
    lines = figure_lines(seed=5)
    batch = _batch(spark, scratch, lines)
    shuffled = list(lines["pool"])
    random.Random(9).shuffle(shuffled)
    stream_folder = os.path.join(scratch, "stream")
    write_assets(stream_folder)
    write_parts(stream_folder, "pool", split(shuffled, 6))
    got = figures.streaming_band_bars(spark, stream_folder, files_per_trigger=1,
                                      pattern="pool_rollover_figures-*.parquet")
    want = assets.pool_band_bars(spark, batch)
    cols = ("asset_id", "section_key", "title", "data", "categories")
    assert _rows(got, *cols) == _rows(want, *cols)


def test_late_lines_in_delivery_order_match_the_batch_count(spark, scratch):
    lines = figure_lines(seed=21)
    batch = _batch(spark, scratch, lines)
    stream_folder = os.path.join(scratch, "stream")
    write_assets(stream_folder)
    for kind, rows in lines.items():
        ordered = sorted(rows, key=lambda r: r["delivered_at"])
        write_parts(stream_folder, kind, split(ordered, 3))
    patterns = {"home": "home_loan_figures-*.parquet", "car": "car_loan_figures-*.parquet",
                "pool": "pool_rollover_figures-*.parquet"}
    got = figures.streaming_late_lines(spark, stream_folder, files_per_trigger=1, patterns=patterns)
    want = quality.late_lines(spark, batch)
    cols = ("kind", "asset_id", "line_count", "late_count", "first_late_at")
    assert _rows(got, *cols) == _rows(want, *cols)
    assert len(_rows(want, *cols)) > 0


def test_late_lines_of_all_tables_are_tracked_side_by_side(spark, scratch, monkeypatch):
    folder, state, latest, written = _batch(spark, scratch, figure_lines(seed=21)), f"{scratch}/state", figures.latest, []

    def reading(*args):
        written.append({kind for kind in ("home", "car", "pool") if os.path.isdir(f"{state}/{kind}/changelog")})
        return latest(*args)

    monkeypatch.setattr(figures, "latest", reading)
    assert figures.streaming_late_lines(spark, folder, state_folder=state).count() == quality.late_lines(spark, folder).count() > 0
    assert written == [{"home", "car", "pool"}] * 3


def test_a_table_of_several_part_files_streams_like_one_file(spark, scratch):
    batch = _batch(spark, scratch, figure_lines(seed=5))
    table = "home_loan_figures.parquet"
    spark.read.parquet(f"{batch}/{table}").repartition(3).write.parquet(f"{scratch}/parts/{table}")
    rows = lambda folder: sorted(map(str, figures.stream_rows(spark, folder, HOME, files_per_trigger=1).collect()))
    assert rows(f"{scratch}/parts") == rows(batch) != []


def test_an_alert_comes_once_and_tells_which_years(spark, scratch):
    at = lambda day: dt.datetime(2024, 1, day, 12, 0, 0, 5)
    line = lambda asset, day, year: {"asset_id": asset, "delivered_at": at(day), "Year": year, "Count": "1", "Note": None}
    lines = [line(4, 1, "2020"), line(4, 2, "2021"), line(4, 2, "2019"), line(4, 2, "2018"), line(4, 2, "2019"), line(4, 2, None),
             line(4, 3, "2017"), line(7, 1, "2020"), line(7, 1, "2019"), line(7, 4, "2020"), line(5, 1, "2022"), line(5, 4, "Total"),
             line(5, 5, "FY19")]
    lines.sort(key=lambda row: row["delivered_at"])
    want = [("car", 4, "file:///data/car.csv", at(2), ["2018", "2019"], "2020"),
            ("car", 5, "hdfs://nn/monitor/pool.csv", at(5), ["FY19"], "Total")]
    days = [[row for row in lines if row["delivered_at"] == at(day)] for day in range(1, 6)]
    for name, parts in (("whole", [lines]), ("by-day", days)):
        folder = os.path.join(scratch, name)
        write_tables(folder, {"home": [], "car": [], "pool": []})
        write_parts(folder, "car", parts[:2])
        alerts = lambda: sorted(map(tuple, figures.late_line_alerts(
            spark, folder, files_per_trigger=1, patterns={"car": "car_loan_figures-*.parquet"}, state_folder=f"{folder}-state").collect()))
        first = alerts()
        write_parts(folder, "car", parts[2:], first=2)
        assert alerts() == want and first == (want if name == "whole" else want[:1])
