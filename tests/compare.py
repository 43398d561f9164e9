"""Helpers to run reference SQL in DuckDB and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb

JSON_COLUMNS = {"comment_tree"}


def duck(folder: str, sql: str):
    """Run ``sql`` with every Parquet table of ``folder`` as a view; return (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value, column: str = ""):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def rows_of(cols, rows):
    return sorted((tuple(norm(v, c) for v, c in zip(r, cols)) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]
