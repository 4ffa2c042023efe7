"""Comparing a query's rows with its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import json

import duckdb

TABLES = ("monitor_assets", "home_loan_figures", "car_loan_figures", "pool_rollover_figures", "monitor_runs")
JSON_COLUMNS = ("report", "line")


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def _key(row: dict) -> str:
    row = dict(row)
    for c in JSON_COLUMNS:
        if isinstance(row.get(c), str):
            # JSON text compares as parsed JSON with its key order kept.
            row[c] = json.loads(row[c], object_pairs_hook=lambda pairs: [list(p) for p in pairs])
    return json.dumps(row, sort_keys=True, default=str)


def sql_rows(folder: str, sql: str) -> list[str]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return sorted(_key(_plain(dict(zip(names, r)))) for r in rel.fetchall())


def frame_rows(df) -> list[str]:
    return sorted(_key(_plain(r.asDict(recursive=True))) for r in df.collect())


def assert_same(df, folder: str, sql: str) -> None:
    got, want = frame_rows(df), sql_rows(folder, sql)
    assert len(got) == len(want)
    missing = sorted(set(want) - set(got))[:2]
    extra = sorted(set(got) - set(want))[:2]
    assert got == want, f"missing {missing} extra {extra}"
