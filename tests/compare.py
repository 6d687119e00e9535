"""Multiset comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["card_holders", "bank_accounts", "bank_cards", "txn_feed", "terminal_feed", "blacklist_feed", "feed_files",
          "holder_changes", "account_changes", "card_changes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (and in column names), else a short description."""
    cols, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if got == expected:
        return None
    extra = list((got - expected).items())[:limit]
    missing = list((expected - got).items())[:limit]
    return (
        f"spark {sum(got.values())} rows, sql {sum(expected.values())} rows; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
