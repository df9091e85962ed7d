"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "shop_orders", "shoppers", "order_lines", "products", "category_names", "merchants",
    "order_payments", "order_reviews", "geo_samples",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_rows, sql_rows, ordered: bool = False):
    """None when equal (as lists if ordered, else as multisets), else a short description."""
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = sql_rows if ordered else sorted(sql_rows, key=_key)
    if a == b:
        return None
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return f"spark {len(a)} rows, sql {len(b)} rows; spark only {only_a}; sql only {only_b}"
