"""Landed feeds: rating and title lines already split into text fields.

A landed file belongs to the load batch whose folder holds it, and a line is
identified by ``(file_name, line_no)``: redelivered files list their lines more
than once, so each line counts once. Everything here is a narrow projection or
a filter, plus one shuffle on the line identity to drop redeliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.ids import (
    canonical_digits,
    id_is_valid,
    id_text,
    id_text_is_valid,
    score_is_blank,
    score_is_valid,
    valid_score_value,
)

LINE_KEY = ["file_name", "line_no"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def folder_of(file_name: Column) -> Column:
    """Batch folder of a landed file, ``<feed>/<folder>/``, also for files in folders below it."""
    return F.concat(F.substring_index(file_name, "/", 2), F.lit("/"))


def schedule_folders(schedule: DataFrame, feed: str) -> DataFrame:
    """Schedule rows keyed by the folder of one feed (``ratings`` or ``titles``).

    The schedule holds one row per planned load, so it is broadcast.
    """
    folder_col = "ratings_folder" if feed == "ratings" else "titles_folder"
    return F.broadcast(
        schedule.select(
            F.col(folder_col).alias("_folder"),
            F.col("batch_id"),
            F.col("as_of"),
        )
    )


def with_batch(lines: DataFrame, schedule: DataFrame, feed: str) -> DataFrame:
    """Attach ``batch_id`` and the batch's ``as_of`` clock; files in no batch get NULL."""
    return (
        lines.withColumn("_folder", folder_of(F.col("file_name")))
        .join(schedule_folders(schedule, feed), "_folder", "left")
        .drop("_folder")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line identity once.

    Rows that share ``(file_name, line_no)`` are copies, equal in every
    column, so a whole-row ``distinct`` keeps one of each. It is a hash
    aggregate with a map-side partial step, so copies are combined before
    the shuffle and even a line delivered a great many times reaches one
    task as at most one row per map task. Callers project first: the shuffle
    then carries only the columns they need, and the result is the same
    because copies agree.
    """
    return lines.distinct()


def files_with_copies(lines: DataFrame) -> DataFrame:
    """file_name of each file that lists some line more than once.

    Line numbers are marked in bitmaps, which map tasks combine, so no line is shuffled:
    a file has copies if it has more rows than marks.
    """
    marked = lines.groupBy("file_name", F.bitmap_bucket_number("line_no").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("marks")
    )
    return marked.where("rows > marks").select("file_name").distinct()


RATING_OUTPUT = ["batch_id", "as_of", "file_name", "line_no", "user_id", "anime_id", "rating", "landed_at"]


def rating_lines(
    feed: DataFrame, schedule: DataFrame, columns: list[str] | None = None, repeated: DataFrame | None = None
) -> DataFrame:
    """Valid rating lines with batch, normalised ids and integer score, each line once.

    The validity filter (one regular expression per id and one for the
    score) runs before the projection, which then only trims zeros and casts,
    so each expression is evaluated once per row. Both run map-side, before
    the deduplicating shuffle, which moves only the requested ``columns``
    (plus the line identity). Default columns: batch_id, as_of, file_name,
    line_no, user_id, anime_id, rating, landed_at.

    ``repeated`` may name the files that list a line more than once (see
    :func:`files_with_copies`); lines of all other files are then not shuffled.
    """
    if repeated is not None:
        once = rating_lines_as_listed(feed.join(repeated, "file_name", "left_anti"), schedule)
        again = rating_lines(feed.join(repeated, "file_name", "left_semi"), schedule, columns)
        return again.unionByName(once.select(*(columns or RATING_OUTPUT)))
    columns = list(columns or RATING_OUTPUT)
    keep = list(dict.fromkeys(LINE_KEY + columns))
    return distinct_lines(rating_lines_as_listed(feed, schedule).select(*keep)).select(*columns)


def rating_lines_as_listed(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Valid rating lines with batch, normalised ids and integer score, as often as they are listed."""
    return with_batch(valid_rating_lines(feed), schedule, "ratings")


def valid_rating_lines(feed: DataFrame) -> DataFrame:
    """Valid rating lines with normalised ids and integer score, as often as they are listed."""
    user, anime, score = id_text(F.col("user_id")), id_text(F.col("anime_id")), F.col("rating")
    valid = feed.where(id_text_is_valid(user) & id_text_is_valid(anime) & score_is_valid(score))
    return valid.select(
        "file_name",
        "line_no",
        canonical_digits(user).alias("user_id"),
        canonical_digits(anime).alias("anime_id"),
        valid_score_value(score).alias("rating"),
        "landed_at",
    )


def rating_reject_reason(user_id: Column, anime_id: Column, rating: Column) -> Column:
    """First failing field of a rating line, in field order; NULL for a valid line."""
    return (
        F.when(~id_is_valid(user_id), F.lit("user_id"))
        .when(~id_is_valid(anime_id), F.lit("anime_id"))
        .when(~score_is_valid(rating), F.lit("rating"))
    )


def rating_rejects(feed: DataFrame) -> DataFrame:
    """Distinct rating lines with an invalid or NULL id, or an invalid score, and the reason."""
    reason = rating_reject_reason(F.col("user_id"), F.col("anime_id"), F.col("rating"))
    rejected = feed.select(
        "file_name", "line_no", "user_id", "anime_id", "rating", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    return distinct_lines(rejected)


TITLE_FIELDS = ["name", "genre", "type", "episodes", "rating", "members"]


def invalid_titles(lines: DataFrame) -> DataFrame:
    """Title lines with an invalid or NULL id, and the reason."""
    rejected = lines.where(~F.coalesce(id_is_valid(F.col("anime_id")), F.lit(False)))
    return rejected.select("file_name", "line_no", "anime_id", *TITLE_FIELDS, F.lit("anime_id").alias("reason"))


def title_rejects(feed: DataFrame) -> DataFrame:
    """Distinct title lines with an invalid or NULL id, and the reason."""
    return distinct_lines(invalid_titles(feed))


TITLE_OUTPUT = ["batch_id", "as_of", "file_name", "line_no", "anime_id", *TITLE_FIELDS, "landed_at"]


def title_lines(feed: DataFrame, schedule: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Title lines with a valid id, the id normalised and every other field as given, each line once.

    Default columns: batch_id, as_of, file_name, line_no, anime_id, the six
    text fields, landed_at.
    """
    columns = list(columns or TITLE_OUTPUT)
    keep = list(dict.fromkeys(LINE_KEY + columns))
    return distinct_lines(title_lines_as_listed(feed, schedule).select(*keep)).select(*columns)


def title_lines_as_listed(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Title lines with batch, a valid and normalised id and every other field as given, as often as they are listed."""
    anime = id_text(F.col("anime_id"))
    typed = feed.where(id_text_is_valid(anime)).select(
        "file_name",
        "line_no",
        canonical_digits(anime).alias("anime_id"),
        *TITLE_FIELDS,
        "landed_at",
    )
    return with_batch(typed, schedule, "titles")


# DuckDB SQL stating the line rules, over the feed tables registered as views.
# One CTE per step: each line once, its batch by folder, normalised ids and score.
RATING_LINES_CTE = r"""
lines AS (SELECT DISTINCT * FROM rating_feed),
typed AS (
  SELECT l.file_name, l.line_no, l.landed_at, s.batch_id,
    l.user_id AS raw_user, l.anime_id AS raw_anime, l.rating AS raw_rating,
    nullif(regexp_extract(trim(replace(replace(l.user_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') AS user_id,
    nullif(regexp_extract(trim(replace(replace(l.anime_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') AS anime_id,
    CASE WHEN regexp_full_match(l.rating, '-?[0-9]+') THEN TRY_CAST(l.rating AS INTEGER) END AS rating,
    (l.rating IS NULL OR trim(l.rating) = '') AS blank
  FROM lines l LEFT JOIN load_schedule s ON s.ratings_folder = regexp_extract(l.file_name, '^(.*/)', 1)
),
valid AS (
  SELECT * FROM typed
  WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND (rating IS NOT NULL OR blank)
)
"""

NORMALISE_RATING_FEED_SQL = (
    "WITH " + RATING_LINES_CTE
    + "SELECT batch_id, file_name, line_no, user_id, anime_id, rating, landed_at FROM valid"
)

REJECT_INVALID_RATING_LINES_SQL = (
    "WITH " + RATING_LINES_CTE
    + """
SELECT file_name, line_no, raw_user AS user_id, raw_anime AS anime_id, raw_rating AS rating,
  CASE WHEN user_id IS NULL THEN 'user_id' WHEN anime_id IS NULL THEN 'anime_id' ELSE 'rating' END AS reason
FROM typed
WHERE user_id IS NULL OR anime_id IS NULL OR NOT (rating IS NOT NULL OR blank)
"""
)

NORMALISE_TITLE_FEED_SQL = r"""
WITH lines AS (SELECT DISTINCT * FROM title_feed)
SELECT s.batch_id, l.file_name, l.line_no,
  nullif(regexp_extract(trim(replace(replace(l.anime_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') AS anime_id,
  l.name, l.genre, l.type, l.episodes, l.rating, l.members, l.landed_at
FROM lines l LEFT JOIN load_schedule s ON s.titles_folder = regexp_extract(l.file_name, '^(.*/)', 1)
WHERE nullif(regexp_extract(trim(replace(replace(l.anime_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') IS NOT NULL
"""
