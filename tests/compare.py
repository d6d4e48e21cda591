"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ["shop_sales", "sales_feed_lines", "shop_embeddings", "shop_segments", "shop_attributes",
          "scaler_params", "encoder_weights"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 5) if math.isfinite(v) else v))
        elif isinstance(v, tuple):
            out.append((2, str(tuple(round(x, 5) if isinstance(x, float) and math.isfinite(x) else x for x in v))))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return False
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _cent_step(a, b):
    """Two roundings to 2 decimals of the same mean lying on a midpoint differ by one cent."""
    return isinstance(a, float) and isinstance(b, float) and abs(abs(a - b) - 0.01) < 1e-9


def assert_same_rows(spark_rows, sql_rows, tol=1e-9, columns=None, rounded=()):
    assert len(spark_rows) == len(sql_rows), f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(sql_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ: {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            if name in rounded and _cent_step(u, v):
                continue
            if name in rounded and isinstance(u, tuple) and isinstance(v, tuple) and len(u) == len(v):
                if all(_cent_step(p, q) or _close(p, q, tol) for p, q in zip(u[:24], v[:24])) \
                        and _close(u[24:], v[24:], tol):
                    continue
            assert _close(u, v, tol), f"row {i} column {name}: spark {u!r} sql {v!r}\n{x}\n{y}"


ROUNDED = {f"avg_{kind}_month_{m}" for kind in ("sales_qty", "unique_products") for m in range(1, 13)}
ROUNDED.add("features")


def assert_matches_sql(df, base_dir, sql, tol=1e-9):
    con = duck(base_dir)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), tol, columns=df.columns, rounded=ROUNDED)
