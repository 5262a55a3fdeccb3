"""Compare a Spark DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["user_profiles", "click_events", "event_messages", "session_messages", "user_arrivals", "token_vault", "column_catalog",
          "field_policies"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, sql: str, data_dir: str, places: int = 6) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_duck(duck(data_dir), sql, places)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
