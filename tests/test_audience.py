"""Audience reports, typed titles and inbox loads against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from ratehouse.plans.catalog import typed_catalog
from ratehouse.plans.warehouse import Warehouse

TITLE = "anime_id string, name string, genre string, type string, episodes string, rating string, members string"


def _lines(spark):
    rows = [
        (dt.datetime(2024, 12, 1, 2), "1", "1", 7), (dt.datetime(2024, 12, 1, 2), "1", "1", None), (dt.datetime(2024, 12, 2), "1", "2", -1),
        (dt.datetime(2024, 12, 8, 23), "2", "1", -2), (dt.datetime(2024, 12, 8), "2", "3", 9), (dt.datetime(2024, 12, 17), "1", "4", None),
    ]
    return spark.createDataFrame(rows, "as_of timestamp_ntz, user_id string, anime_id string, rating int")


def test_typed_catalog_accepts_or_rejects_every_row(spark):
    rows = [
        ("1", "A ", "g", "TV", "Unknown", "", "10"), ("1", "A ", "g", "TV", "Unknown", None, "010"),
        ("2", "B", None, None, "12", "-9.99", None), ("3", "C", "g", "TV", "1", "10.00", "1"), ("3", "C", "g", "TV", "1", "1.5", "1"),
        ("4", "D", "g", "TV", "1", "1.5", "1"), ("4", "D2", "g", "TV", "1", "1.5", "1"), ("99999999999", "E", "g", "TV", "1", "1", "1"),
        ("5", "x" * 256, "g", "TV", "many", "1", "1"), ("6", "F", "g", "TV", "", "1", "1"), ("7", "G", "g", "t" * 51, "1", "1", "1"),
    ]
    accepted, rejected = typed_catalog(spark.createDataFrame(rows, TITLE))
    assert {tuple(r) for r in accepted.collect()} == {
        (1, "A ", "g", "TV", None, None, 10), (2, "B", None, None, 12, Decimal("-9.99"), None), (3, "C", "g", "TV", 1, Decimal("1.50"), 1)
    }
    assert Counter((r["anime_id"], r["reason"]) for r in rejected.collect()) == {
        ("3", "rating"): 1, ("4", "conflicting rows"): 2, ("99999999999", "anime_id"): 1, ("5", "name"): 1, ("6", "episodes"): 1, ("7", "type"): 1
    }


def test_tables_without_a_load_stamp_get_an_empty_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    old, new = wh.start("load", None, None), wh.start("load", None, None)
    rows = spark.createDataFrame([("1", "2", 3)], "user_id string, anime_id string, rating int")
    rows.write.parquet(wh.version_path("stg_rating", old.run_id))  # written before the column existed
    wh.write(new, "stg_rating", rows)
    for run in (old, new):
        assert [tuple(r) for r in wh.read_version("stg_rating", run.run_id).collect()] == [("1", "2", 3, None)]
