"""Dimension builders of the star schema, and their daily extensions.

Dimensions are small next to the fact table but still grow with the data
(titles, users, genres), so none of them is collected or numbered in one
task. The calendar and the director list are bounded by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import CALENDAR_END, CALENDAR_START, calendar_rows, date_series
from ratehouse.functions.draws import (
    DEFAULT_SEED,
    draw_age,
    draw_gender,
    draw_release_year,
    draw_tier,
)
from ratehouse.functions.ids import id_as_int
from ratehouse.operators.checks import LoadCheckError, require_no_rows
from ratehouse.operators.numbering import number_by_batch, number_rows
from ratehouse.plans.staging import (
    RATING_KEY,
    TITLE_KEY,
    Feeds,
    failed_rating_batches,
    failed_title_batches,
    rating_merge_input,
    title_merge_input,
)

SEEDED_USERS = 73515
DIRECTOR_NAME_MAX = 100


# --- calendar ---------------------------------------------------------------


def build_dim_date(spark: SparkSession, end: dt.date = CALENDAR_END, start: dt.date = CALENDAR_START) -> DataFrame:
    """Day calendar from ``start`` to ``end``, both included."""
    return calendar_rows(date_series(spark, start, end))


def latest_load_date(schedule: DataFrame) -> dt.date:
    """Date of the latest load clock in the schedule (one tiny aggregate)."""
    return schedule.agg(F.max(F.to_date("as_of"))).collect()[0][0]


def warehouse_calendar_end(schedule: DataFrame) -> dt.date:
    """The later of the default calendar end and the latest scheduled load date."""
    latest = latest_load_date(schedule)
    return max(CALENDAR_END, latest) if latest else CALENDAR_END


def extend_dim_date(spark: SparkSession, current_end: dt.date, through: dt.date) -> DataFrame:
    """Calendar rows after ``current_end`` through ``through``; empty when already covered."""
    return calendar_rows(date_series(spark, current_end + dt.timedelta(days=1), through))


def date_key_lookup(schedule: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar key of each load clock, NULL when its date is outside the calendar."""
    cal = F.broadcast(calendar.select("date", "date_id"))
    return (
        schedule.select("batch_id", "as_of", F.to_date("as_of").alias("date"))
        .join(cal, "date", "left")
        .select("batch_id", "as_of", "date_id")
    )


# --- directors --------------------------------------------------------------


def build_dim_director(directors: DataFrame) -> DataFrame:
    """Director dimension from the director list; fails on a bad id or an over-long name."""
    dim = directors.select(
        F.col("director_id").cast("int").alias("director_id"), F.col("director_name")
    )
    bad = (
        dim.groupBy("director_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.length("director_name")).alias("len"))
        .where(F.col("director_id").isNull() | (F.col("n") > 1) | (F.col("len") > DIRECTOR_NAME_MAX))
    )
    require_no_rows(bad, "dim_director has a NULL or repeated id, or a name over 100 characters")
    return dim


# --- users ------------------------------------------------------------------


def user_rows(user_ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Users with drawn age, gender and tier from a DataFrame of int ``user_id``."""
    uid = F.col("user_id")
    return user_ids.select(
        uid.cast("int").alias("user_id"),
        draw_age(uid, seed).alias("age"),
        draw_gender(uid, seed).alias("gender"),
        draw_tier(uid, seed).alias("subscription_type"),
    )


def build_dim_user(spark: SparkSession, n_users: int = SEEDED_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded users 1..n with repeatable drawn attributes."""
    return user_rows(spark.range(1, n_users + 1).withColumnRenamed("id", "user_id"), seed)


def staged_rating_keys(feeds: Feeds, upto: int | None = None) -> DataFrame:
    """Keys of valid rating lines of the full load and of successful daily merges up to ``upto``.

    Every such line leaves its key in staging, and staging never deletes, so
    these are exactly the staged keys after ``upto``.
    """
    lines = rating_merge_input(feeds, upto)
    failed = sorted(failed_rating_batches(feeds, upto))
    if failed:
        lines = lines.where(~F.col("batch_id").isin(failed))
    return lines.select("batch_id", *RATING_KEY)


def extend_dim_user(feeds: Feeds, upto: int | None = None, n_users: int = SEEDED_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded users plus every staged rater outside 1..n, with drawn attributes."""
    spark = feeds.spark
    uid = id_as_int(F.col("user_id"))
    new_ids = (
        staged_rating_keys(feeds, upto)
        .select(uid.alias("user_id"))
        .where(F.col("user_id").isNotNull() & ~F.col("user_id").between(1, n_users))
        .distinct()
    )
    return build_dim_user(spark, n_users, seed).unionByName(user_rows(new_ids, seed))


# --- genres -----------------------------------------------------------------


def build_dim_genre(titles: DataFrame) -> DataFrame:
    """Distinct whole genre strings numbered 1..n in binary order, NULL first; lists are not split."""
    return build_dim_genre_counted(titles)[0]


def build_dim_genre_counted(titles: DataFrame) -> tuple[DataFrame, int]:
    """The genre dimension and its row count (the count bounds the facts' genre draws)."""
    genres = titles.select(F.col("genre").alias("genre_name")).distinct()
    n = int(genres.count())
    numbered = number_rows(genres, [F.col("genre_name").asc_nulls_first()], "genre_id")
    return numbered.select(F.col("genre_id").cast("int"), "genre_name"), n


def genres_by_batch(lines: DataFrame, batches: list[int]) -> DataFrame:
    """The genre dimension after ``batches``, the successful ones, given their title lines.

    Each batch numbers all genre strings then staged in binary order (NULL first), after
    the greatest key so far, and adds those that are new. So keys have gaps. A title's
    genres are staged from the batch that brought them to the one that updates the title.
    """
    later = Window.partitionBy(*TITLE_KEY).orderBy("batch_id").rangeBetween(1, Window.unboundedFollowing)
    held = lines.select(*TITLE_KEY, "batch_id", "genre").distinct()
    held = held.select("genre", F.col("batch_id").alias("since"), F.min("batch_id").over(later).alias("until"))
    first = held.groupBy("genre").agg(F.min("since").alias("first"))
    adding = [b for b in batches if b in {int(r[0]) for r in first.select("first").distinct().collect()}]
    listed = F.filter(
        F.array(*(F.lit(b).cast("bigint") for b in adding)).cast("array<bigint>"),
        lambda b: (b >= F.col("since")) & (b < F.coalesce("until", b + 1)),
    )
    staged = held.select("genre", F.explode(listed).alias("batch_id")).distinct()
    known = first.select(F.col("genre").alias("_genre"), "first")
    staged = staged.join(known, F.col("genre").eqNullSafe(F.col("_genre"))).drop("_genre")
    numbered, _ = number_by_batch(staged, [F.col("genre").asc_nulls_first()], F.col("batch_id") == F.col("first"), "genre_id")
    return numbered.select(F.col("genre_id").cast("int"), F.col("genre").alias("genre_name"))


def extend_dim_genre(feeds: Feeds, upto: int | None = None) -> DataFrame:
    """Genre dimension after the daily extensions up to ``upto``; see :func:`genres_by_batch`."""
    failed = failed_title_batches(feeds, upto)
    lines = title_merge_input(feeds, upto).where(~F.col("batch_id").isin(sorted(failed)) if failed else F.lit(True))
    return genres_by_batch(lines, [b for b in sorted(feeds.schedule_rows) if b not in failed])


# --- titles -----------------------------------------------------------------


def build_dim_movie(titles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Title dimension: one row per id with its name and a drawn release year.

    ``titles`` holds ``anime_id`` (normalised text) and ``name``. Deduplication
    happens before drawing, and an id with two names fails the load.
    """
    pairs = titles.select("anime_id", "name").distinct()
    two_names = pairs.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    require_no_rows(two_names, "a title id has more than one name")
    mid = id_as_int(F.col("anime_id"))
    return pairs.select(
        mid.alias("movie_id"), F.col("name").alias("title"), draw_release_year(mid, seed).alias("release_year")
    )


def extend_dim_movie(feeds: Feeds, upto: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Title dimension after the daily extensions up to ``upto``.

    For each batch in order, staged ids missing from the dimension are added
    with their staged name. A batch in which such an id carries two or more
    names fails and adds nothing. Titles already present keep their name.

    Per id, the staged history is at most one entry per batch: its first
    staging batch ``f`` with the names of those lines, then single-line
    updates. An id first staged under several names holds them until the
    next batch ``g`` that updates it, so every batch in ``[f, g)`` fails;
    the failed set is the union of those ranges, at most one entry per
    batch. Each id is then added at the first batch that does not fail.
    """
    spark = feeds.spark
    upto = feeds.last_batch() if upto is None else upto
    initial_titles = feeds.titles(["batch_id", "anime_id", "name"]).where(F.col("batch_id") == 0)
    initial = build_dim_movie(initial_titles, seed)

    lines = title_merge_input(feeds, upto)
    t_failed = sorted(failed_title_batches(feeds, upto))
    if t_failed:
        lines = lines.where(~F.col("batch_id").isin(t_failed))
    # Per (id, batch): how many distinct names (NULL counts) and the name when there is one.
    per_batch = lines.groupBy(*TITLE_KEY, "batch_id").agg(
        (F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).alias("n_names"),
        F.max("name").alias("name"),
    )
    # At most one entry per scheduled batch per id.
    hist = per_batch.groupBy(*TITLE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("batch_id", "n_names", "name"))).alias("hist")
    )
    f = F.col("hist")[0]["batch_id"]
    ids = hist.where(f > 0).select(
        "anime_id",
        "hist",
        f.alias("f"),
        F.col("hist")[0]["n_names"].alias("n_names"),
        F.get(F.col("hist"), 1)["batch_id"].alias("g"),
    )
    blocked = (
        ids.where(F.col("n_names") > 1)
        .select(
            F.explode(
                F.sequence(F.col("f"), F.coalesce(F.col("g") - 1, F.lit(upto).cast("bigint")))
            ).alias("b")
        )
        .distinct()
        .collect()
    )
    blocked_batches = {int(r["b"]) for r in blocked}
    scheduled = list(feeds.schedule_rows)
    open_batches = sorted(b for b in scheduled if 0 < b <= upto and b not in blocked_batches)
    start = F.when(F.col("n_names") > 1, F.col("g")).otherwise(F.col("f"))
    open_arr = F.array(*[F.lit(b).cast("bigint") for b in open_batches]) if open_batches else F.array().cast("array<bigint>")
    added_at = F.array_min(F.filter(open_arr, lambda b: b >= start))
    added = ids.withColumn("a", added_at).where(F.col("a").isNotNull())
    upto_a = F.filter("hist", lambda h: h["batch_id"] <= F.col("a"))
    name_at = F.get(upto_a, F.size(upto_a) - 1)["name"]
    mid = id_as_int(F.col("anime_id"))
    new_rows = added.select(
        mid.alias("movie_id"), name_at.alias("title"), draw_release_year(mid, seed).alias("release_year")
    ).join(initial.select("movie_id"), "movie_id", "left_anti")
    return initial.unionByName(new_rows)


# --- viewer counts ----------------------------------------------------------


def build_view_count(initial_ratings: DataFrame) -> DataFrame:
    """Distinct raters per title over the initially staged ratings, whatever the score."""
    return initial_ratings.groupBy("anime_id").agg(F.count_distinct("user_id").alias("view_count")).select(
        id_as_int(F.col("anime_id")).alias("movie_id"), F.col("view_count").cast("int")
    )


__all__ = [
    "LoadCheckError",
    "SEEDED_USERS",
    "build_dim_date",
    "build_dim_director",
    "build_dim_genre",
    "build_dim_movie",
    "build_dim_user",
    "build_view_count",
    "date_key_lookup",
    "extend_dim_date",
    "extend_dim_genre",
    "extend_dim_movie",
    "extend_dim_user",
    "genres_by_batch",
    "latest_load_date",
    "staged_rating_keys",
    "user_rows",
    "warehouse_calendar_end",
]


# DuckDB SQL stating what the dimension builders return, over the tables registered as views.
DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS INTEGER) AS quarter
FROM range(DATE '2010-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
"""

DATE_KEY_LOOKUP_SQL = """
SELECT batch_id, as_of,
  CASE WHEN CAST(as_of AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2024-12-31'
       THEN CAST(strftime(as_of, '%Y%m%d') AS INTEGER) END AS date_id
FROM load_schedule
"""
