"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Used by the tests to check each query against a second, independently
written formulation. DuckDB reads the same ``<table>.parquet`` files as
views named after the tables.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

TABLES: tuple[str, ...] = ("outcome_records", "outcome_snapshots", "api_pages")


def duckdb_rows(sql: str, base_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df: DataFrame, sql: str, base_dir: str, digits: int = 9) -> str:
    """Empty string when the results hold the same rows (as multisets); else a description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (
        f"rows differ ({sum(a.values())} spark vs {sum(b.values())} duckdb);"
        f" only in spark: {only_s}; only in duckdb: {only_d}"
    )
