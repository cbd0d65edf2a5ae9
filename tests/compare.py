"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("device_log", "device_log_short", "event_vocabulary", "device_types", "log_lines")


def normalise_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(normalise_value(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str, views: dict | None = None):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows, limit: int = 10):
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected_rows)
    if got != want:
        missing = list((want - got).items())[:limit]
        extra = list((got - want).items())[:limit]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra\nmissing: {missing}\nextra: {extra}")
