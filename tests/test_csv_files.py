"""CSV feed files: quoted titles, CRLF ratings, and a staging load from files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ratehouse.plans.pipelines import load_staging_from_csv
from ratehouse.plans.warehouse import Warehouse
from ratehouse.sources.csv_files import read_rating_csv, read_title_csv

# Made-up feed files for the tests.
TITLES = (
    "anime_id,name,genre,type,episodes,rating,members\n"
    '1,Alpha,"Action, Comedy",TV,12,8.10,1000\n'
    "2,Beta,Drama,Movie,1,7.25,500\n"
    '3,"A ""B"", C",Drama,Special,Unknown,,40\n'
    "10,Gamma,,TV,24,6.00,10\n"
)
RATINGS = "user_id,anime_id,rating\n1,1,7\n2,1,8\n2,1,8\n9,1,10\n1,2,-1\n2,2,-2\n3,3,4\n3,10,\n1,77,5\n07,2,bad\n"


def _write(text: str, name: str, newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return folder


def test_quoted_title_fields(spark):
    rows = {r["anime_id"]: r for r in read_title_csv(spark, _write(TITLES, "titles.csv")).collect()}
    assert rows["1"]["genre"] == "Action, Comedy"
    assert rows["3"]["name"] == 'A "B", C'
    assert len(rows) == 4


def test_crlf_ratings_read_like_lf(spark):
    lf = [tuple(r)[:3] for r in read_rating_csv(spark, _write(RATINGS, "r.csv")).collect()]
    crlf = [tuple(r)[:3] for r in read_rating_csv(spark, _write(RATINGS, "r.csv", "\r\n")).collect()]
    assert sorted(lf, key=str) == sorted(crlf, key=str)
    assert ("3", "10", None) in lf


def test_staging_from_files(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    run = load_staging_from_csv(
        wh, spark, _write(RATINGS, "r.csv", "\r\n"), _write(TITLES + "x9,Bad,Drama,TV,1,5.00,1\n", "t.csv"), dt.datetime(2024, 12, 1)
    )
    staged = sorted((tuple(r) for r in wh.read_version("stg_rating", run.run_id).collect()), key=str)
    assert len(staged) == 9 and ("3", "10", None, None) in staged
    rejected = [(r["user_id"], r["reason"]) for r in wh.read_version("quarantine_ratings", run.run_id).collect()]
    assert rejected == [("07", "rating")]
    assert wh.read_version("stg_catalog", run.run_id).count() == 4
    assert [(r["anime_id"], r["name"], r["reason"]) for r in wh.read_version("quarantine_titles", run.run_id).collect()] == [("x9", "Bad", "anime_id")]
