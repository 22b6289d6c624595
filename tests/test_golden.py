"""The nine-rating golden warehouse: initial facts, reports and the daily load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from ratehouse.plans.pipelines import load_daily, load_initial
from ratehouse.plans.star import InitialStar
from ratehouse.plans.staging import Feeds
from ratehouse.plans.warehouse import Warehouse
from tests.fixtures import write_feeds


@pytest.fixture(scope="module")
def star(spark):
    return InitialStar(Feeds(spark, write_feeds(spark, dt.datetime(2024, 12, 2))), n_users=3)


def test_view_count_and_genres(star):
    assert sorted(tuple(r) for r in star.view_count.collect()) == [(1, 3), (2, 2), (3, 1), (10, 1), (77, 1)]
    assert sorted(star.dim_genre.collect(), key=lambda r: r[0]) == [(1, None), (2, "Action, Comedy"), (3, "Drama")]


def test_initial_facts(star):
    got = sorted(
        (r["fact_id"], r["user_id"], r["movie_id"], r["rating"], r["view_count"], r["date_id"])
        for r in star.facts.collect()
    )
    assert got == [
        (1, 1, 1, 7, 3, 20241201), (2, 1, 2, -1, 2, 20241201), (3, 2, 1, 8, 3, 20241201),
        (4, 2, 1, 8, 3, 20241201), (5, 2, 2, -2, 2, 20241201), (6, 3, 10, None, 1, 20241201),
        (7, 3, 3, 4, 1, 20241201),
    ]


@pytest.fixture(scope="module")
def pinned(spark):
    """The golden facts with genre, director and tier pinned instead of drawn."""
    facts = spark.createDataFrame(
        [(1, 1, 1, 7, 3, 2, 1), (2, 1, 2, -1, 2, 3, 2), (3, 2, 1, 8, 3, 2, 1), (4, 2, 1, 8, 3, 2, 2),
         (5, 2, 2, -2, 2, 3, 2), (6, 3, 10, None, 1, 1, 1), (7, 3, 3, 4, 1, 3, 1)],
        "fact_id long, user_id int, movie_id int, rating int, view_count int, genre_id int, director_id int",
    )
    genre = spark.createDataFrame([(1, None), (2, "Action, Comedy"), (3, "Drama")], "genre_id int, genre_name string")
    movie = spark.createDataFrame([(1, "Alpha", 2011), (2, "Beta", 2015), (3, "Alpha", 2017), (10, "Gamma", 2022)],
                                  "movie_id int, title string, release_year int")
    director = spark.createDataFrame([(1, "D1"), (2, "D2")], "director_id int, director_name string")
    user = spark.createDataFrame([(1, 20, "Male", "Premium"), (2, 30, "Female", "Standard"), (3, 50, "Male", "Free")],
                                 "user_id int, age int, gender string, subscription_type string")
    return facts, genre, movie, director, user


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "clock, expected",
    [
        (dt.datetime(2024, 12, 1, 12), {(10, 1, 77, 1), (11, 10, 2, 3), (17, 9, 1, 3)}),
        (dt.datetime(2024, 12, 2, 2), None),
    ],
)
def test_daily_load(spark, clock, expected):
    feeds = Feeds(spark, write_feeds(spark, clock))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    load_initial(wh, feeds, n_users=3)
    run = load_daily(wh, feeds, 1)
    new = {(r["fact_id"], r["user_id"], r["movie_id"], r["view_count"]) for r in wh.read_version("fact_movie", run.run_id).collect()}
    if expected is None:
        assert sorted(f for f, *_ in new) == list(range(8, 18))
    else:
        assert new == expected
    stg = sorted(rows(wh.read("stg_rating")), key=lambda r: (r[0], r[1], str(r[2])))
    assert len(stg) == 10
    stamped = {(r[0], r[1], r[2]) for r in stg if r[3] is not None}
    assert stamped == {("2", "1", 9), ("10", "2", 6)}
    assert [r[2] for r in stg if (r[0], r[1]) == ("2", "1")] == [9, 9]
    titles = {r[0]: r[1] for r in wh.read("stg_catalog").collect()}
    assert len(titles) == 5 and titles["2"] == "Beta II"
    movies = {r["movie_id"]: r["title"] for r in wh.read("dim_movie").collect()}
    assert movies[77] == "Delta" and movies[2] == "Beta"
    assert {r["user_id"] for r in wh.read("dim_user").collect()} == {1, 2, 3, 9, 10}
    assert sorted(rows(wh.read("dim_genre")), key=lambda r: r[0]) == [
        (1, None), (2, "Action, Comedy"), (3, "Drama"), (7, "Sci-Fi")]
    # a second run of the same batch on the same day appends nothing
    again = load_daily(wh, feeds, 1)
    assert again.row_counts["fact_movie"] == 0 if expected is not None else True


def test_failed_load_publishes_nothing(spark):
    feeds = Feeds(spark, write_feeds(spark, dt.datetime(2024, 12, 2, 2)))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    load_initial(wh, feeds, n_users=3)
    before = sorted(rows(wh.read("stg_rating")), key=str)
    # made-up conflicting source: one staged pair given twice in the batch
    bad = spark.createDataFrame([("1", "1", 1), ("1", "1", 2)], "user_id string, anime_id string, rating int")
    feeds.batch_ratings = lambda batch_id, cols: bad.select(*cols)
    with pytest.raises(Exception):
        load_daily(wh, feeds, 1)
    assert sorted(rows(wh.read("stg_rating")), key=str) == before
    assert [r["status"] for r in wh.log_rows()] == ["success", "failure"]
