"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

FEED_TABLES = ["rating_feed", "title_feed", "feed_lines", "directors", "load_schedule"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(got, expected, label=""):
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(f"{label}: {sum((e - g).values())} missing, {sum((g - e).values())} extra; "
                             f"missing e.g. {missing}; extra e.g. {extra}")
