"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

RAW_TABLES = ("history_lines", "topic_records", "route_requests", "route_count_messages", "landed_events")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(names: list[str], rows: list[tuple], order: list[str]) -> Counter:
    index = [names.index(c) for c in order]
    return Counter(tuple(normalize(r[i]) for i in index) for r in rows)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    """Same columns and the same multiset of rows (floats to 9 places, times in UTC micros)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    assert sorted(s_names) == sorted(d_names), (s_names, d_names)
    left, right = multiset(s_names, s_rows, s_names), multiset(d_names, d_rows, s_names)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
