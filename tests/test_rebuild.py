"""Tables that jobs write are read back, a star is rebuilt from staged tables, and bad keys publish nothing; rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ratehouse import queries as Q
from ratehouse.operators.checks import LoadCheckError
from ratehouse.plans.pipelines import warehouse_for
from ratehouse.plans.rebuild import rebuild_star
from ratehouse.plans.warehouse import Warehouse
from tests.fixtures import write_batches

FIELD = ("Drama", "TV", "1", "5.00", "9")
CLOCK = dt.datetime(2025, 1, 3, 2)


def _staged(spark, wh, ratings, titles):
    run = wh.start("stage", None, None)
    wh.write(run, "stg_rating", spark.createDataFrame(ratings, "user_id string, anime_id string, rating int"))
    columns = "anime_id string, name string, genre string, type string, episodes string, rating string, members string"
    wh.write(run, "stg_catalog", spark.createDataFrame(titles, columns))
    wh.finish(run, "success", "", "")


def test_star_is_rebuilt_from_any_staged_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    directors = spark.createDataFrame([(1, "D1")], "director_id long, director_name string")
    ratings = [("80000", "1", 7), ("5", "1", None), ("5", "1", None), ("99999999999", "1", 3), ("5", "2", 4), ("5", "3", 1)]
    titles = [("1", "Alpha", *FIELD), ("2", "x" * 256, *FIELD)]
    _staged(spark, wh, ratings, titles)
    rebuild_star(wh, directors, CLOCK)
    facts = [(r["fact_id"], r["user_id"], r["movie_id"], r["date_id"], r["rating"], r["view_count"], r["last_updated"]) for r in wh.read("fact_movie").collect()]
    assert sorted(facts) == [(1, 5, 1, 20250103, None, 2, CLOCK), (2, 5, 1, 20250103, None, 2, CLOCK), (3, 80000, 1, 20250103, 7, 2, CLOCK)]
    assert Counter(r["reason"] for r in wh.read("quarantine_staging").collect()) == {"user_id out of range": 1, "name too long": 1}
    assert wh.read("stg_rating").count() == 6 and wh.read("dim_user").count() == 73516

    _staged(spark, wh, ratings, [*titles, ("1", None, *FIELD)])
    with pytest.raises(LoadCheckError):
        rebuild_star(wh, directors, CLOCK)
    assert wh.read("fact_movie").count() == 3 and wh.log_rows()[-1]["status"] == "failure"
    _staged(spark, wh, ratings[:1], titles)
    rebuild_star(wh, directors, CLOCK)
    assert wh.read("fact_movie").count() == 1 and wh.read("stg_rating").count() == 1


@pytest.fixture(scope="module")
def tables(spark):
    return write_batches(
        spark,
        {0: [("1", "Alpha", *FIELD)], 1: [("1", "Beta", *FIELD), ("2", "New", *FIELD)]},
        {0: [("1", "1", "7"), ("80000", "1", "8"), ("1", "9", "8")], 1: [("1", "1", ""), ("3", "2", "5")]},
    )


def test_merged_versions_and_viewer_counts_are_written(spark, tables):
    clock = dt.datetime(2024, 12, 2, 2)
    ratings = {("1", "1", None, clock), ("80000", "1", 8, None), ("1", "9", 8, None), ("3", "2", 5, clock)}
    for job, table, expected in (
        (Q.merge_rating_delta, "stg_rating", ratings),
        (Q.merge_title_delta, "stg_catalog", {("1", "Beta", *FIELD, clock), ("2", "New", *FIELD, clock)}),
        (Q.build_view_count, "view_count", {(1, 2), (9, 1)}),
    ):
        assert {tuple(r) for r in job(spark, tables).collect()} == expected
        assert {tuple(r) for r in warehouse_for(spark, tables, job.__name__).read(table).collect()} == expected


def test_facts_with_bad_keys_are_not_published(spark, tables, monkeypatch):
    assert Q.build_initial_facts(spark, tables).count() == 1
    wh = warehouse_for(spark, tables, "build_initial_facts")
    monkeypatch.setattr(Q.InitialStar, "dim_movie", property(lambda star: spark.createDataFrame([], "movie_id int")))
    with pytest.raises(LoadCheckError):
        Q.build_initial_facts(spark, tables)
    assert len(wh.successful_runs()) == 1 and wh.log_rows()[-1]["status"] == "failure"
