"""Small made-up monitoring tables with the awkward values real files hold, written as Parquet.

Every value here is invented for the tests: periods such as ' 2019', 'FY19', '2019-20', '999' and null, numbers with
commas and leading zeros, repeated lines and repeated delivery times.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

PERIODS = ["2017", "2018", "2019", "2019", "2020", "2021", " 2019", "2019 ", "FY19", "2019-20", "999", "10000",
           "02019", "Total", "", None]
NUMBERS = ["1", "007", "1,204", "750,000", "750000.00", " 12 ", "n/a", "-", "5%", "", None]
NOTES = ["Segment A", "segment a", "  corrected ", "late, re-delivery", "é, ü", "", None]
BANDS = ("rollover_le5pct", "rollover_le10pct", "rollover_le15pct", "rollover_le25pct", "rollover_gt25pct")

ASSETS = [(1, "hdfs://nn/monitor/a/home.csv", "CSV", "home"), (2, "hdfs://nn/monitor/b/home.csv//", None, "home"),
          (3, "s3a://bucket/x/HOME.CSV", "csv", "home"), (4, "file:///data/car.csv", "Csv", "car"),
          (5, "hdfs://nn/monitor/pool.csv", "PARQUET", "pool"), (6, "hdfs://nn/monitor/other/pool.csv", "CSV", "pool"),
          (7, "hdfs://nn/monitor/car2.csv", "JSON", "car"), (8, "hdfs://nn/monitor/empty.csv", "CSV", None),
          (9, "hdfs://nn/monitor/..//", "CSV", "car")]


def _lines(rng: random.Random, kind: str, asset_id: int, n: int) -> list[dict]:
    start = dt.datetime(2019, 1, 1)
    out = []
    for _ in range(n):
        row = {"asset_id": asset_id,
               "delivered_at": start + dt.timedelta(days=rng.randrange(0, 2000), minutes=rng.choice([0, 0, 30]))}
        if kind == "pool":
            row["year"] = rng.choice(PERIODS)
            row.update({b: rng.choice(NUMBERS) for b in BANDS})
        else:
            row.update({"Year": rng.choice(PERIODS), "Count": rng.choice(NUMBERS)})
            if kind == "home":
                row.update({"Max": rng.choice(NUMBERS), "Min": rng.choice(NUMBERS)})
            row["Note"] = rng.choice(NOTES)
        out.append(row)
        if rng.random() < 0.05:
            out.append(dict(row))
    return out


COLUMNS = {
    "home": ["asset_id", "Year", "Count", "Max", "Min", "Note", "delivered_at"],
    "car": ["asset_id", "Year", "Count", "Note", "delivered_at"],
    "pool": ["asset_id", "year", *BANDS, "delivered_at"],
}
TABLES = {"home": "home_loan_figures", "car": "car_loan_figures", "pool": "pool_rollover_figures"}


def figure_lines(seed: int = 7, per_asset: int = 60) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = {k: [] for k in TABLES}
    for asset_id, _, _, kind in ASSETS:
        if kind is None:
            continue
        lines[kind] += _lines(rng, kind, asset_id, per_asset * (3 if asset_id == 1 else 1))
    return lines


def _arrow(kind: str, rows: list[dict]) -> pa.Table:
    fields = [pa.field(c, pa.int64() if c == "asset_id" else pa.timestamp("us") if c == "delivered_at"
                       else pa.string()) for c in COLUMNS[kind]]
    return pa.table({c: [r[c] for r in rows] for c in COLUMNS[kind]}, schema=pa.schema(fields))


def write_assets(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([pa.field("asset_id", pa.int64()), pa.field("file_url", pa.string()),
                        pa.field("file_format", pa.string()), pa.field("description", pa.string()),
                        pa.field("registered_at", pa.timestamp("us"))])
    table = pa.table({"asset_id": [a[0] for a in ASSETS], "file_url": [a[1] for a in ASSETS],
                      "file_format": [a[2] for a in ASSETS], "description": [None] * len(ASSETS),
                      "registered_at": [dt.datetime(2018, 1, 1)] * len(ASSETS)}, schema=schema)
    pq.write_table(table, os.path.join(folder, "monitor_assets.parquet"))


# Made-up run requests: (run_id, minute, entry, start_date, output_dir, output_url, input_ids, expected reason).
RUNS = [
    (1, 0, "score", "2018", "hdfs://nn/out/t/", "hdfs://nn/out/r1", [1, 4, 5], None),
    (2, 1, "metrics", "2019", "hdfs://nn/out/t", "hdfs://nn/out/r1", [3, 6], None),
    (3, 2, "score", None, "hdfs://nn/out/t", "hdfs://nn/out/r2", [1], "no_start"),
    (4, 3, "score", "", "hdfs://nn/out/t", "hdfs://nn/out/r2", [1], "no_start"),
    (5, 4, "score", "2018", None, "hdfs://nn/out/r2", [1], "no_output_dir"),
    (6, 5, "score", "2018", "hdfs://nn/out/t", "", [1], "no_output_url"),
    (7, 6, "score", "2018", "hdfs://nn/out/t", "hdfs://nn/out/r2", [], "no_inputs"),
    (8, 7, "score", "2018", "hdfs://nn/out/t", "hdfs://nn/out/r2", [1, 99], "unknown_asset"),
    (9, 8, "score", "2018", "hdfs://nn/out/t", "hdfs://nn/out/r2", [7, 1], "json_format"),
    (10, 9, "score", "2018", "hdfs://nn/out/t", "hdfs://nn/out/r2", [1, 2], "duplicate_name"),
    (11, 10, "score", "2018", "hdfs://nn/out/t", "hdfs://nn/out/r2", [1, 1], "duplicate_name"),
    (12, 11, "metrics", " 2018", "hdfs://nn/out/u", "hdfs://nn/out/r3", [2], None),
    (13, 12, "score", "FY18", "hdfs://nn/out/u", "hdfs://nn/out/r3", [8], "unknown_kind"),
    (14, 13, "score", "2018", "hdfs://nn/out/u", "hdfs://nn/out/r3", [9], "bad_name"),
]


def write_runs(folder: str) -> None:
    schema = pa.schema([pa.field("run_id", pa.int64()), pa.field("requested_at", pa.timestamp("us")),
                        pa.field("entry", pa.string()), pa.field("start_date", pa.string()),
                        pa.field("output_dir", pa.string()), pa.field("output_url", pa.string()),
                        pa.field("input_ids", pa.list_(pa.int64()))])
    base = dt.datetime(2026, 6, 1)
    table = pa.table({"run_id": [r[0] for r in RUNS],
                      "requested_at": [base + dt.timedelta(minutes=r[1]) for r in RUNS],
                      "entry": [r[2] for r in RUNS], "start_date": [r[3] for r in RUNS],
                      "output_dir": [r[4] for r in RUNS], "output_url": [r[5] for r in RUNS],
                      "input_ids": [r[6] for r in RUNS]}, schema=schema)
    pq.write_table(table, os.path.join(folder, "monitor_runs.parquet"))


def write_tables(folder: str, lines: dict[str, list[dict]]) -> None:
    """Each figure table as one Parquet file named after it, plus the asset and run tables."""
    write_assets(folder)
    write_runs(folder)
    for kind, rows in lines.items():
        pq.write_table(_arrow(kind, rows), os.path.join(folder, f"{TABLES[kind]}.parquet"))


def write_parts(folder: str, kind: str, parts: list[list[dict]], first: int = 0) -> None:
    """Lines of one table as numbered files, their modification times in part order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts, start=first):
        path = os.path.join(folder, f"{TABLES[kind]}-{i:03d}.parquet")
        pq.write_table(_arrow(kind, rows), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def split(rows: list[dict], pieces: int) -> list[list[dict]]:
    size = -(-len(rows) // pieces)
    return [rows[i:i + size] for i in range(0, len(rows), size)]
