"""Expected results: a query's SQL, run by DuckDB over the same Parquet tables, and groups of texts from all pairs."""

from __future__ import annotations

import re

import duckdb


def assert_same_rows(df, folder: str, sql: str, *tables: str) -> None:
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.sql(sql)
    assert df.columns == result.columns
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, df.collect()), key=key) == sorted(result.fetchall(), key=key)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def grouped_by_hand(rows, size, percent):
    """Per row of ``rows`` of id and text: id, number of runs, and smallest id of its group; all pairs are compared."""
    sets = [shingles(text, size) for _, text in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {c: min(rows[i][0] for i, own in enumerate(component) if own == c) for c in component}
    return sorted((doc, len(s), smallest[c]) for (doc, _), s, c in zip(rows, sets, component))
