"""Helpers to compare Spark results with expected-result SQL run by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("click_log", "buy_log", "click_lines", "buy_lines", "corpus_lines", "stop_list")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    for x, y in zip(a, b):
        assert x == y, (x, y)
    i = s_cols.index("pos") if "pos" in s_cols else None
    if i is not None and sorted(r[i] for r in d_rows) == list(range(1, len(d_rows) + 1)):  # one list, not one per group
        assert [r[i] for r in s_rows] == list(range(1, len(s_rows) + 1)), "rows not in report order"
