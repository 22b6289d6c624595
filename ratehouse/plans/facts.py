"""Fact snapshots: one fact per staged rating of a staged title, per load date.

A fact pairs every staged rating row with every staged title row of the same
id (a title staged twice gives two facts). The pairing is an equi-join of
ratings against titles; the two hot titles make it skewed, which adaptive
execution splits at run time. Viewer counts are joined to the titles before
the big join, so the ratings are shuffled once.

Fact ids follow the text order of ``(user_id, anime_id, rating)`` and are
assigned by :func:`ratehouse.operators.numbering.number_rows`, never by a
single-partition window. Director, genre and duration are draws keyed by the
fact id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.dates import date_key
from ratehouse.functions.draws import (
    DEFAULT_SEED,
    DIRECTOR_COUNT,
    draw_director,
    draw_duration,
    draw_genre,
)
from ratehouse.functions.ids import id_as_int
from ratehouse.operators.numbering import number_rows


def fact_order() -> list[Column]:
    """Text order of the fact key. Rows that share it are equal, so their order does not matter."""
    return [F.col("user_id").asc(), F.col("anime_id").asc(), F.col("rating").asc_nulls_first()]


def rating_title_pairs(ratings: DataFrame, titles: DataFrame, view_count: DataFrame) -> DataFrame:
    """Every staged rating (user_id, anime_id, rating) paired with every staged title row of the same id, with its viewer count.

    Ratings of titles without a viewer count drop out with the inner join.
    """
    titled = titles.select("anime_id").join(
        view_count.select("movie_id", "view_count"), id_as_int(F.col("anime_id")) == F.col("movie_id")
    )
    return ratings.select("user_id", "anime_id", "rating").join(titled, "anime_id")


def number_facts(pairs: DataFrame, start: int = 0) -> DataFrame:
    """Fact ids start+1.. in fact order."""
    return number_rows(pairs, fact_order(), "fact_id", start=start)


def fact_rows(
    numbered: DataFrame,
    date_id: Column,
    n_genres: int,
    last_updated: Column,
    n_directors: int = DIRECTOR_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Typed fact columns from numbered pairs, with the fact-keyed draws."""
    fid = F.col("fact_id")
    return numbered.select(
        fid.cast("bigint").alias("fact_id"),
        id_as_int(F.col("user_id")).alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        date_id.cast("int").alias("date_id"),
        draw_genre(fid, n_genres, seed).alias("genre_id"),
        draw_director(fid, n_directors, seed).alias("director_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("view_count").cast("int").alias("view_count"),
        draw_duration(fid, seed).alias("duration"),
        last_updated.cast("timestamp_ntz").alias("last_updated"),
    )


def seeded_user(user_id: Column, n_users: int) -> Column:
    return id_as_int(user_id).between(1, n_users)


def build_initial_facts(
    ratings: DataFrame,
    titles: DataFrame,
    view_count: DataFrame,
    as_of,
    n_genres: int,
    n_users: int,
    seed: int = DEFAULT_SEED,
    n_directors: int = DIRECTOR_COUNT,
) -> DataFrame:
    """First snapshot: all pairs numbered, then only pairs of seeded users kept (ids keep gaps)."""
    pairs = rating_title_pairs(ratings, titles, view_count)
    numbered = number_facts(pairs).where(seeded_user(F.col("user_id"), n_users))
    return fact_rows(
        numbered,
        date_key(F.lit(as_of)),
        n_genres,
        F.lit(None),
        n_directors=n_directors,
        seed=seed,
    )


def initial_fact_measures(
    ratings: DataFrame, titles: DataFrame, view_count: DataFrame, n_users: int
) -> DataFrame:
    """Initial facts without ids or fact-keyed draws: user_id, movie_id, rating, view_count.

    Reports that group by title or user need nothing keyed by the fact id, so
    they skip the numbering and its checkpoint.
    """
    pairs = rating_title_pairs(ratings, titles, view_count).where(seeded_user(F.col("user_id"), n_users))
    return pairs.select(
        id_as_int(F.col("user_id")).alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("view_count").cast("int").alias("view_count"),
    )
