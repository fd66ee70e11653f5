"""Comparison helpers: run SQL in DuckDB over line tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LINE_TABLES = ("trip_lines", "station_lines", "language_lines", "post_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LINE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    names, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names]
    assert normalized(got) == normalized(expected)
