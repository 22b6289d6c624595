"""Daily dimension extensions over small made-up feeds."""

from __future__ import annotations

from ratehouse import queries as Q
from tests.fixtures import write_batches


def t(i, name, genre="Drama"):
    return (i, name, genre, "TV", "1", "7.00", "10")


def test_extend_dim_movie_waits_for_one_name(spark):
    tables = write_batches(
        spark,
        titles={
            0: [t("1", "A")],
            1: [t("2", "B"), t("2", "B2"), t("3", "C")],
            2: [t("2", "B3")],
            3: [t("1", "A2")],
        },
        ratings={0: [("1", "1", "5")]},
    )
    got = {(r["movie_id"], r["title"]) for r in Q.extend_dim_movie(spark, tables).collect()}
    assert got == {(1, "A"), (2, "B3"), (3, "C")}
    assert {(r["movie_id"], r["title"]) for r in Q.extend_dim_movie(spark, tables, batch=1).collect()} == {(1, "A")}


def test_extend_dim_genre_numbers_after_the_maximum(spark):
    tables = write_batches(
        spark,
        titles={0: [t("1", "A", "Drama"), t("2", "B", None)], 1: [t("3", "C", "Sci-Fi"), t("4", "D", "Action")], 2: [t("3", "C", "Drama"), t("5", "E", "Zoo")]},
        ratings={0: [("1", "1", "5")]},
    )
    got = sorted(tuple(r) for r in Q.extend_dim_genre(spark, tables).collect())
    # Batch 1 numbers NULL, Action, Drama and Sci-Fi from 3 on; batch 2 NULL, Action, Drama and Zoo from 7 on.
    assert got == [(1, None), (2, "Drama"), (4, "Action"), (6, "Sci-Fi"), (10, "Zoo")]


def test_extend_dim_user_adds_new_raters(spark):
    tables = write_batches(
        spark,
        titles={0: [t("1", "A")]},
        ratings={0: [("1", "1", "5"), ("80000", "1", "4")], 1: [("90000", "1", "3"), ("2", "1", "")]},
    )
    users = {r["user_id"] for r in Q.extend_dim_user(spark, tables).collect()}
    assert len(users) == 73515 + 2 and {80000, 90000} <= users
