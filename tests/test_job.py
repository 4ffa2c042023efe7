"""The whole job over small CSV files: golden report, CSV copies and refusals before any write."""

from __future__ import annotations

import glob
import json
import os

import pytest

from trendreport.plans.job import metrics, monitor_job, score
from tests.fixtures import CAR_CSV, GOLDEN, HOME_CSV, POOL_CSV, write_files


def _run(spark, root, inputs=None, start="2018", **kw):
    paths = write_files(os.path.join(root, "in"), {"home.csv": HOME_CSV, "car.csv": CAR_CSV, "pool.csv": POOL_CSV})
    if inputs is None:
        inputs = [{"fileUrl": paths["home.csv"], "fileFormat": "CSV"}, {"fileUrl": paths["car.csv"]},
                  {"fileUrl": paths["pool.csv"]}]
    outputs = [{"fileUrl": os.path.join(root, "report")}]
    return monitor_job(spark, inputs, outputs, start=start, output_dir=os.path.join(root, "tables"), **kw)


def _report_lines(root):
    files = [f for f in glob.glob(os.path.join(root, "report", "part-*"))]
    lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    return files, lines


def test_golden_report(spark, scratch):
    _run(spark, scratch)
    files, lines = _report_lines(scratch)
    assert len(files) == 1 and len(lines) == 1
    report = json.loads(lines[0])
    assert list(report) == list(GOLDEN)
    assert report == GOLDEN
    for name, section in GOLDEN.items():
        assert json.dumps(report[name]) == json.dumps(section)


def test_csv_copies(spark, scratch):
    _run(spark, scratch)
    home = glob.glob(os.path.join(scratch, "tables", "home.csv", "part-*.csv"))
    assert len(home) == 1
    text = open(home[0], encoding="utf-8").read().splitlines()
    assert text == ["Year,Count,Max,Min", '2019,120,"750,000",45000', "2020,,820000,", "2021,140,910000,52000"]
    car = spark.read.option("header", True).csv(os.path.join(scratch, "tables", "car.csv")).collect()
    assert [r["Count"] for r in car] == ["007", "310"]


def test_empty_after_start(spark, scratch):
    _run(spark, scratch, start="2999")
    _, lines = _report_lines(scratch)
    report = json.loads(lines[0])
    assert report["pool.csv"] == []
    assert report["pool.csv_vertical_bar"]["data"] == {}
    assert report["home.csv_bar_graph"]["categories"] == []
    pool = glob.glob(os.path.join(scratch, "tables", "pool.csv", "part-*.csv"))
    assert len(pool) == 1
    assert open(pool[0], encoding="utf-8").read().splitlines()[0].startswith("Year,Rollover Current Year <=5%")


def test_refusals_write_nothing(spark, scratch):
    paths = write_files(os.path.join(scratch, "in"), {"home.csv": HOME_CSV, "a/x.csv": CAR_CSV, "b/x.csv": CAR_CSV})
    outputs = [{"fileUrl": os.path.join(scratch, "report")}]
    cases = [
        [{"fileUrl": paths["home.csv"]}, {"fileUrl": paths["home.csv"], "fileFormat": "JSON"}],
        [{"fileUrl": paths["a/x.csv"]}, {"fileUrl": paths["b/x.csv"]}],
        [],
    ]
    for inputs in cases:
        with pytest.raises(ValueError):
            monitor_job(spark, inputs, outputs, start="2018", output_dir=os.path.join(scratch, "tables"))
    assert not os.path.exists(os.path.join(scratch, "report"))
    assert not os.path.exists(os.path.join(scratch, "tables"))


def test_missing_settings(spark, scratch):
    paths = write_files(os.path.join(scratch, "in"), {"home.csv": HOME_CSV})
    outputs = [{"fileUrl": os.path.join(scratch, "report")}]
    with pytest.raises(ValueError):
        monitor_job(spark, [{"fileUrl": paths["home.csv"]}], outputs, output_dir=os.path.join(scratch, "t"))
    with pytest.raises(ValueError):
        monitor_job(spark, [{"fileUrl": paths["home.csv"]}], outputs, start="2018")


def test_lower_case_json_is_read(spark, scratch):
    paths = write_files(os.path.join(scratch, "in"), {"car.csv": CAR_CSV})
    outputs = [{"fileUrl": os.path.join(scratch, "report")}]
    report = score(spark, [{"fileUrl": paths["car.csv"], "fileFormat": "json"}], outputs, [],
                   start="2018", output_dir=os.path.join(scratch, "t")).collect()[0]["report"]
    # Outputs are never replaced: a second run into the same folders is refused, and runs into new folders.
    with pytest.raises(ValueError, match="already exist"):
        metrics(spark, [{"fileUrl": paths["car.csv"]}], outputs, [], start="2018",
                output_dir=os.path.join(scratch, "t"))
    again = metrics(spark, [{"fileUrl": paths["car.csv"]}], [{"fileUrl": os.path.join(scratch, "report2")}], [],
                    start="2018", output_dir=os.path.join(scratch, "t2")).collect()[0]["report"]
    assert json.loads(report) == json.loads(again)
    assert json.loads(report)["car.csv"] == GOLDEN["car.csv"]
