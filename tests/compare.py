"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

FLOAT_TOLERANCE = 1e-9


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 9)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert a == e, f"order or rows differ:\n{a[:10]}\n{e[:10]}"
        return
    a, e = normalize(actual), normalize(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]}, extra {list(extra.items())[:5]}"
