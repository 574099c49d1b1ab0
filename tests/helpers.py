"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import decimal
import io

import duckdb

RAW_TABLES = (
    "movie_review",
    "log_review",
    "log_review_late",
    "purchase_file",
    "purchase_file_late",
    "purchase_history",
    "purchase_delivery",
)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan Spark prints for ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
