"""Order-insensitive comparison of Spark results with DuckDB results.

Rows are matched after sorting on their non-float values (and floats rounded
coarsely); floats then compare with a relative tolerance, since Spark and
DuckDB may sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("anchor_stations", "load_archive", "load_feed_pages", "weather_payloads", "forecast_runs")
REL_TOL = 1e-7
ABS_TOL = 1e-9


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def sort_key(row):
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    rough = tuple(f"{v:.3g}" for v in row if isinstance(v, float))
    return exact, rough


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=sort_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    diffs = []
    for g, w in zip(got, want):
        bad = [(c, x, y) for c, x, y in zip(cols, g, w) if not same_value(x, y)]
        if bad:
            diffs.append((g[:2], bad))
    assert not diffs, (len(diffs), diffs[:5])
