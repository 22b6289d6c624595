"""The initial star schema built from the full load (batch 0), as lazy DataFrames.

:class:`InitialStar` wires staging, dimensions, viewer counts and the first
fact snapshot together so reports and checks share one definition. Nothing
is computed until a DataFrame is used; the genre count (one scalar) and the
fact numbering run when the facts are first needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.draws import DEFAULT_SEED
from ratehouse.plans import dimensions as dims
from ratehouse.plans.facts import build_initial_facts, initial_fact_measures
from ratehouse.plans.staging import Feeds


class InitialStar:
    """Dimensions and first fact snapshot of the full load."""

    def __init__(self, feeds: Feeds, n_users: int = dims.SEEDED_USERS, seed: int = DEFAULT_SEED, staged: tuple[DataFrame, DataFrame] | None = None):
        """``staged`` may hold the full load's ratings and titles where they are already staged, so that no feed is read again."""
        self.feeds = feeds
        self.spark = feeds.spark
        self.n_users = n_users
        self.seed = seed
        if staged:
            self.ratings, self.titles = staged

    @cached_property
    def ratings(self) -> DataFrame:
        """Batch 0 valid rating lines."""
        return self.feeds.ratings(["batch_id", "user_id", "anime_id", "rating"]).where(
            F.col("batch_id") == 0
        )

    @cached_property
    def titles(self) -> DataFrame:
        """Batch 0 title lines with valid ids."""
        return self.feeds.titles(["batch_id", "anime_id", "name", "genre"]).where(
            F.col("batch_id") == 0
        )

    @cached_property
    def as_of(self):
        return self.feeds.batch_clock(0)

    @cached_property
    def view_count(self) -> DataFrame:
        return dims.build_view_count(self.ratings)

    @cached_property
    def _genres(self) -> tuple[DataFrame, int]:
        return dims.build_dim_genre_counted(self.titles)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return self._genres[0]

    @cached_property
    def n_genres(self) -> int:
        """Genre draw bound: the size of the genre dimension."""
        return self._genres[1]

    @cached_property
    def n_directors(self) -> int:
        """Director draw bound: the size of the director dimension."""
        return int(self.dim_director.count())

    @cached_property
    def dim_movie(self) -> DataFrame:
        return dims.build_dim_movie(self.titles, self.seed)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dims.build_dim_user(self.spark, self.n_users, self.seed)

    @cached_property
    def dim_director(self) -> DataFrame:
        return dims.build_dim_director(self.feeds.table("directors"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.build_dim_date(self.spark)

    @cached_property
    def facts(self) -> DataFrame:
        """First fact snapshot with ids, draws and viewer counts."""
        return build_initial_facts(
            self.ratings,
            self.titles,
            self.view_count,
            self.as_of,
            self.n_genres,
            self.n_users,
            self.seed,
            n_directors=self.n_directors,
        )

    @cached_property
    def measures(self) -> DataFrame:
        """First snapshot without fact ids: user_id, movie_id, rating, view_count."""
        return initial_fact_measures(self.ratings, self.titles, self.view_count, self.n_users)


# DuckDB SQL stating the first fact snapshot and its dimensions, over the feed tables
# registered as views. Draws: u(tag, key) = first 8 hex digits of md5('42|tag|key') / 2^32.
STAR_CTE = r"""
title_lines AS (SELECT DISTINCT * FROM title_feed),
titles0 AS (
  SELECT l.file_name, l.line_no, l.name, l.genre,
    nullif(regexp_extract(trim(replace(replace(l.anime_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') AS anime_id
  FROM title_lines l JOIN load_schedule s ON s.titles_folder = regexp_extract(l.file_name, '^(.*/)', 1)
  WHERE s.batch_id = 0
),
titles AS (SELECT * FROM titles0 WHERE anime_id IS NOT NULL),
ratings0 AS (SELECT file_name, line_no, user_id, anime_id, rating FROM valid WHERE batch_id = 0),
view_count AS (
  SELECT CAST(anime_id AS INTEGER) AS movie_id, CAST(count(DISTINCT user_id) AS INTEGER) AS view_count
  FROM ratings0 GROUP BY anime_id
),
dim_genre AS (
  SELECT CAST(row_number() OVER (ORDER BY genre NULLS FIRST) AS INTEGER) AS genre_id, genre AS genre_name
  FROM (SELECT DISTINCT genre FROM titles)
),
n_genres AS (SELECT count(*) AS g FROM dim_genre),
dim_movie AS (
  SELECT CAST(anime_id AS INTEGER) AS movie_id, name AS title,
    CASE
      WHEN ('0x' || substr(md5('42|year1|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.14 THEN 2011
      WHEN ('0x' || substr(md5('42|year2|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.28 THEN 2015
      WHEN ('0x' || substr(md5('42|year3|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.42 THEN 2017
      WHEN ('0x' || substr(md5('42|year4|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.57 THEN 2019
      WHEN ('0x' || substr(md5('42|year5|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.71 THEN 2020
      WHEN ('0x' || substr(md5('42|year6|' || CAST(anime_id AS INTEGER)), 1, 8))::BIGINT / 4294967296.0 < 0.85 THEN 2021
      ELSE 2022 END AS release_year
  FROM (SELECT DISTINCT anime_id, name FROM titles)
),
dim_user AS (
  SELECT CAST(i AS INTEGER) AS user_id,
    CAST(18 + floor(('0x' || substr(md5('42|age|' || i), 1, 8))::BIGINT / 4294967296.0 * 43) AS INTEGER) AS age,
    CASE WHEN ('0x' || substr(md5('42|gender|' || i), 1, 8))::BIGINT / 4294967296.0 > 0.5 THEN 'Male' ELSE 'Female' END AS gender,
    CASE
      WHEN ('0x' || substr(md5('42|tier1|' || i), 1, 8))::BIGINT / 4294967296.0 < 0.33 THEN 'Premium'
      WHEN ('0x' || substr(md5('42|tier2|' || i), 1, 8))::BIGINT / 4294967296.0 < 0.66 THEN 'Standard'
      ELSE 'Free' END AS subscription_type
  FROM range(1, 73516) t(i)
),
pairs AS (
  SELECT r.user_id, r.anime_id, r.rating, v.view_count
  FROM ratings0 r JOIN titles t ON t.anime_id = r.anime_id
  JOIN view_count v ON v.movie_id = CAST(t.anime_id AS INTEGER)
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY user_id, anime_id, rating NULLS FIRST) AS fact_id FROM pairs
),
facts AS (
  SELECT CAST(fact_id AS BIGINT) AS fact_id, CAST(user_id AS INTEGER) AS user_id, CAST(anime_id AS INTEGER) AS movie_id,
    20241201 AS date_id,
    CAST(1 + floor(('0x' || substr(md5('42|genre|' || fact_id), 1, 8))::BIGINT / 4294967296.0 * (SELECT g FROM n_genres)) AS INTEGER) AS genre_id,
    CAST(1 + floor(('0x' || substr(md5('42|director|' || fact_id), 1, 8))::BIGINT / 4294967296.0 * 15) AS INTEGER) AS director_id,
    rating, view_count,
    CAST(60 + floor(('0x' || substr(md5('42|duration|' || fact_id), 1, 8))::BIGINT / 4294967296.0 * 180) AS INTEGER) AS duration
  FROM numbered WHERE TRY_CAST(user_id AS BIGINT) BETWEEN 1 AND 73515
)
"""
