"""Compare a Spark result with DuckDB running a query's reference SQL."""

import math
import os

import duckdb

TABLES = ("communities", "comment_rows", "post_rows", "post_scrapes", "comment_dump", "post_dump")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, float) else (False, "f", v)
                 for v in row)


def assert_same(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=_key)
    exp.sort(key=_key)
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:5]
