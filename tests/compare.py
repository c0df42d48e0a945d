"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "offer_lines", "observations", "experiment", "doc_headers", "doc_lists", "criteria_tree",
    "judgments", "alternatives", "lineitem", "orders", "events", "conversations",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9, abs_=1e-12, sort_by=None):
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, (names, cols)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    idx = [cols.index(c) for c in sort_by] if sort_by else None
    keyf = (lambda r: _key([r[i] for i in idx])) if idx else _key
    got.sort(key=keyf)
    want.sort(key=keyf)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (g, w)
