"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["access_messages", "counter_deltas", "lookup_keys", "cell_puts", "keyed_lines", "blocked_keys", "text_lines",
          "agent_events", "documents", "events"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, diff[:5]
