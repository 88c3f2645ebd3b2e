"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["txn_raw", "file_lines", "rest_pulls", "stream_messages", "score_requests", "run_markers", "model_meta"]


class SqlResult:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(sql: str, tables_dir: str) -> SqlResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return SqlResult(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: SqlResult) -> None:
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, expected.columns)
    idx = [expected.columns.index(c) for c in columns]
    a = _sorted(tuple(r) for r in spark_df.collect())
    b = _sorted(tuple(r[i] for i in idx) for r in expected.rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"
