"""Compare a Spark query with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["doc_files", "parsed_docs", "chunk_vectors", "questions", "agent_requests",
          "agent_items", "eval_cases", "agent_steps", "answer_log", "index_log", "relevance_labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 6):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist(), digits)
    return v


def spark_rows(df, digits=6):
    return sorted((tuple(canon(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, digits=6):
    rel = con.sql(sql)
    return sorted((tuple(canon(x, digits) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, digits=6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g!r}\n duckdb {w!r}"
