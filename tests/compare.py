"""Comparing a Spark result with rows from DuckDB or pandas, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["metric_samples", "range_responses", "labelled_runs", "score_events", "stress_injections",
          "experiment_runs", "service_samples"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", None)
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def key(row):
    out = []
    for v in row:
        k = norm(v)
        if k[0] == "f":
            k = ("f", round(k[1], 6) if abs(k[1]) < 1e12 else float(f"{k[1]:.9e}"))
        out.append(repr(k))
    return tuple(out)


def close(a, b, rel=1e-7, abs_=1e-9):
    na, nb = norm(a), norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))
    return na == nb


def assert_same_rows(spark_rows, duck_rows, columns=None, ordered=False):
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=key)
        b = sorted(b, key=key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"width {len(ra)} != {len(rb)}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            assert close(x, y), f"row {i} column {name}: {x!r} != {y!r}\n spark={ra}\n duck={rb}"
