"""Helpers that compare a Spark result with the DuckDB statement of the same model."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_VIEWS = ("purchases", "survey", "state_codes", "census_responses", "landing_lines")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in RAW_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}") if value.as_tuple().exponent < -6 else str(value.normalize())
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str):
    """Return (ok, message) comparing columns and rows as multisets."""
    cols, duck = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    a, b = normalized(spark_rows(spark_df)), normalized(duck)
    if a == b:
        return True, f"{len(a)} rows match"
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return False, f"rows differ: spark={len(a)} duckdb={len(b)} spark-only={only_a} duckdb-only={only_b}"
