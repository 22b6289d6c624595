"""Feed-level reports: data quality, delivery and activity, computed without the star.

Each report starts from the landed feeds (see :mod:`ratehouse.sources.feeds`)
and is a handful of grouped aggregates. Per-title and per-rater aggregates
use partial aggregation, so the hot titles and heavy raters are combined
map-side before any shuffle; distinct counts are planned by Spark as a
two-level aggregate keyed by (group, value), which spreads a hot group over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.checks import bound_violations, is_decimal_3_2_text, is_int32_text, longer_than
from ratehouse.plans.reports import int_mean
from ratehouse.plans.staging import (
    RATING_KEY,
    TITLE_KEY,
    Feeds,
    failed_rating_batches,
    failed_title_batches,
    rating_merge_input,
    staged_ratings,
    title_merge_input,
)
from ratehouse.session import ensure_checkpoint_dir
from ratehouse.sources.feeds import LINE_KEY, RATING_LINES_CTE, distinct_lines, folder_of, schedule_folders




# --- delivery ---------------------------------------------------------------


def redelivered_files(rating_feed: DataFrame) -> DataFrame:
    """Rating files with a line listed more than once.

    Columns: file_name, distinct_lines, listed_rows, conflicting (two rows of
    one line differ in some column, NULL equal to NULL).
    """
    row = F.struct(*[F.col(c) for c in rating_feed.columns])
    per_line = rating_feed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("differs"),
    )
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
        F.sum("n").cast("bigint").alias("listed_rows"),
        F.max((F.col("n") > 1).cast("int")).alias("_repeated"),
        F.max(F.col("differs").cast("int")).alias("_differs"),
    )
    return per_file.where(F.col("_repeated") == 1).select(
        "file_name", "distinct_lines", "listed_rows", (F.col("_differs") == 1).alias("conflicting")
    )


def late_files(rating_feed: DataFrame, title_feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Landed files whose latest landing is after their batch's load clock, with the delay in seconds."""

    def one(feed: DataFrame, source: str, folders: str) -> DataFrame:
        per_file = feed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
        return (
            per_file.withColumn("_folder", folder_of(F.col("file_name")))
            .join(schedule_folders(schedule, folders), "_folder")
            .where(F.col("landed_at") > F.col("as_of"))
            .select(
                F.lit(source).alias("source"),
                "file_name",
                "batch_id",
                "as_of",
                "landed_at",
                F.timestamp_diff("SECOND", F.col("as_of"), F.col("landed_at")).cast("bigint").alias("delay_seconds"),
            )
        )

    return one(rating_feed, "rating", "ratings").unionByName(one(title_feed, "title", "titles"))


# --- validity and bounds ----------------------------------------------------


def title_key_conflicts(feeds: Feeds) -> DataFrame:
    """Per batch, title ids defined under two or more names (NULL counts as a name)."""
    lines = feeds.titles(["batch_id", "anime_id", "name"]).where(F.col("batch_id").isNotNull())
    agg = lines.groupBy("batch_id", "anime_id").agg(
        (F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).cast("bigint").alias("n_names"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
    )
    return agg.where(F.col("n_names") >= 2)


NAME_MAX, GENRE_MAX, TYPE_MAX, ID_MAX = 255, 255, 50, 255


def title_bounds() -> list[tuple[str, Column]]:
    """Columns of a title line, each with the condition that its value does not fit the typed table."""
    return [
        ("name", longer_than(F.col("name"), NAME_MAX)),
        ("genre", longer_than(F.col("genre"), GENRE_MAX)),
        ("type", longer_than(F.col("type"), TYPE_MAX)),
        ("episodes", F.col("episodes").isNotNull() & (F.col("episodes") != "Unknown") & ~is_int32_text(F.col("episodes"))),
        (
            "rating",
            F.col("rating").isNotNull() & (F.col("rating") != "") & ~is_decimal_3_2_text(F.col("rating")),
        ),
        ("members", F.col("members").isNotNull() & ~is_int32_text(F.col("members"))),
    ]


def feed_bounds(title_feed: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """Title and rating feed values that do not fit the typed warehouse columns, one row per line and column."""
    rating_rules = [
        ("user_id", longer_than(F.col("user_id"), ID_MAX)),
        ("anime_id", longer_than(F.col("anime_id"), ID_MAX)),
    ]
    t = distinct_lines(title_feed.select(*LINE_KEY, "name", "genre", "type", "episodes", "rating", "members"))
    r = distinct_lines(rating_feed.select(*LINE_KEY, "user_id", "anime_id"))
    return bound_violations(t.withColumn("source", F.lit("title")), title_bounds()).unionByName(
        bound_violations(r.withColumn("source", F.lit("rating")), rating_rules)
    )


# --- activity ---------------------------------------------------------------


def distinct_genre_strings(feeds: Feeds) -> DataFrame:
    """Distinct whole genre strings of all title lines, with first batch and number of ids."""
    lines = feeds.titles(["batch_id", "anime_id", "genre"]).where(F.col("batch_id").isNotNull())
    return lines.groupBy("genre").agg(
        F.min("batch_id").alias("first_batch"), F.count_distinct("anime_id").cast("bigint").alias("n_titles")
    )


def select_distinct_rating_lines(feeds: Feeds) -> DataFrame:
    """Distinct (batch, user, title, score) values of valid rating lines with their line counts."""
    lines = feeds.ratings(["batch_id", *RATING_KEY, "rating"])
    return lines.groupBy("batch_id", *RATING_KEY, "rating").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def user_activity_profile(feeds: Feeds) -> DataFrame:
    """Per rater over all valid lines: lines, distinct titles, scored lines, integer mean, first batch."""
    lines = feeds.ratings(["batch_id", *RATING_KEY, "rating"])
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_distinct("anime_id").cast("bigint").alias("n_titles"),
        F.count("rating").cast("bigint").alias("n_scored"),
        int_mean("rating").alias("avg_rating"),
        F.min("batch_id").alias("first_batch"),
    )


def rating_score_histogram(feeds: Feeds) -> DataFrame:
    """Per (title, score), NULL scores one group: lines and distinct raters."""
    lines = feeds.ratings(["batch_id", *RATING_KEY, "rating"])
    return lines.groupBy("anime_id", "rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.count_distinct("user_id").cast("bigint").alias("n_users")
    )


def hot_title_skew(feeds: Feeds, k: int = 20) -> DataFrame:
    """The k titles with most valid lines (ties by id text), their line counts and share of all lines."""
    ensure_checkpoint_dir(feeds.spark)
    # One row per title, frozen so the total and the top k read it without a second pass over the lines.
    per_title = (
        feeds.ratings(["anime_id"])
        .groupBy("anime_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
        .checkpoint(eager=True)
    )
    total = per_title.agg(F.sum("n_lines")).collect()[0][0] or 0
    top = per_title.orderBy(F.col("n_lines").desc(), F.col("anime_id").asc()).limit(k)
    share = (F.col("n_lines") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return top.select("anime_id", "n_lines", share.cast("double").alias("share"))


def same_title_name_groups(feeds: Feeds) -> DataFrame:
    """Names held by two or more title ids, each id taking the name of its latest line."""
    lines = feeds.titles(["batch_id", "line_no", "anime_id", "name"]).where(F.col("batch_id").isNotNull())
    latest = lines.groupBy("anime_id").agg(F.max(F.struct("batch_id", "line_no", "name")).alias("_l"))
    names = latest.select("anime_id", F.col("_l.name").alias("name")).where(F.col("name").isNotNull())
    return (
        names.groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"))
        .where(F.col("n_ids") >= 2)
    )


# --- late data and staged means ---------------------------------------------


def staged_title_ids(feeds: Feeds, upto: int | None = None) -> DataFrame:
    """Distinct ids staged after ``upto``: batch 0 and successful daily title merges."""
    lines = title_merge_input(feeds, upto).select("batch_id", *TITLE_KEY)
    failed = sorted(failed_title_batches(feeds, upto))
    if failed:
        lines = lines.where(~F.col("batch_id").isin(failed))
    return lines.select(*TITLE_KEY).distinct()


def ratings_waiting_for_titles(feeds: Feeds, upto: int | None = None) -> DataFrame:
    """Staged ratings whose title id is not staged yet, per id: rows, raters and first batch seen."""
    ratings = staged_ratings(feeds, upto)
    waiting = ratings.join(staged_title_ids(feeds, upto), "anime_id", "left_anti")
    per_id = waiting.groupBy("anime_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"), F.count_distinct("user_id").cast("bigint").alias("n_users")
    )
    lines = feeds.ratings(["batch_id", "anime_id"]).where(F.col("batch_id").isNotNull())
    if upto is not None:
        lines = lines.where(F.col("batch_id") <= upto)
    first = lines.groupBy("anime_id").agg(F.min("batch_id").alias("first_batch"))
    return per_id.join(first, "anime_id", "left")


def staged_title_rating_means(feeds: Feeds) -> DataFrame:
    """Per staged title with staged ratings: integer mean, scored count and distinct raters."""
    ratings = staged_ratings(feeds).join(staged_title_ids(feeds), "anime_id", "left_semi")
    return ratings.groupBy("anime_id").agg(
        int_mean("rating").alias("avg_rating"),
        F.count("rating").cast("bigint").alias("n_scored"),
        F.count_distinct("user_id").cast("bigint").alias("n_users"),
    )


# --- per-batch change activity ----------------------------------------------


def _batch_history(per_batch: DataFrame, keys: list[str], failed: list[int]) -> DataFrame:
    """Per key, the batches that carry it, in order, with a success flag and line count.

    ``per_batch`` has one row per (keys, batch_id) with ``n`` lines; the
    history holds at most one entry per scheduled batch, whatever the number
    of lines.
    """
    ok = ~F.col("batch_id").isin(failed) if failed else F.lit(True)
    return per_batch.withColumn("ok", ok).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("batch_id", "ok", "n"))).alias("hist")
    )


def _daily_entries(hist: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (key, daily batch carrying it): staged before the batch, and the batch whose values were staged.

    Just before batch b a key holds the values of its last successful batch
    when that came after its first one (an update overwrites every staged
    row), else the values of the lines that first staged it.
    """
    b = F.col("e.batch_id")
    prior = F.filter("hist", lambda h: h["ok"] & (h["batch_id"] < b))
    first, last = F.get(prior, 0)["batch_id"], F.get(prior, F.size(prior) - 1)["batch_id"]
    return (
        hist.select(*keys, "hist", F.explode("hist").alias("e"))
        .where(b > 0)
        .select(
            *keys,
            b.alias("batch_id"),
            F.col("e.n").alias("n"),
            (F.size(prior) > 0).alias("staged"),
            F.when(last > first, last).otherwise(first).alias("ref"),
        )
    )


def rerating_activity(feeds: Feeds) -> DataFrame:
    """Per daily batch: lines re-rating a staged pair, lines adding a pair, new raters, changed scores.

    Lines are dealt by pair once. Just before a batch a pair holds the scores of its last
    successful batch, so a score has changed unless that batch had it, too.
    """
    lines = rating_merge_input(feeds)
    failed = sorted(failed_rating_batches(feeds))
    dealt = lines.select(*RATING_KEY, "batch_id", "rating").repartition(*RATING_KEY)
    scores = dealt.groupBy(*RATING_KEY, "batch_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    loaded = F.when(~F.col("batch_id").isin(failed), F.col("batch_id")) if failed else F.col("batch_id")
    before = [
        Window.partitionBy(*keys).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
        for keys in (RATING_KEY, [*RATING_KEY, "rating"])
    ]
    entries = scores.select(
        "batch_id", "n", F.max(loaded).over(before[0]).alias("last"), F.max(loaded).over(before[1]).alias("last_with_score")
    )
    staged = F.col("last").isNotNull()
    changed = staged & ~F.col("last").eqNullSafe(F.col("last_with_score"))
    counts = entries.where("batch_id > 0").groupBy("batch_id").agg(
        *(
            F.sum(F.when(which, F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for name, which in (("updated", staged), ("inserted", ~staged), ("changed", changed))
        )
    )
    ok = ~F.col("batch_id").isin(failed) if failed else F.lit(True)
    user_batches = lines.select("user_id", "batch_id").distinct().withColumn("ok", ok)
    first_ok = user_batches.where(F.col("ok")).groupBy("user_id").agg(F.min("batch_id").alias("first_ok"))
    new_users = (
        user_batches.where(F.col("batch_id") > 0)
        .join(first_ok, "user_id", "left")
        .where(F.col("first_ok").isNull() | (F.col("first_ok") >= F.col("batch_id")))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_users"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        counts.join(new_users, "batch_id", "left")
        .select("batch_id", "updated", "inserted", F.coalesce("new_users", zero).alias("new_users"), "changed")
    )


def title_changes(feeds: Feeds) -> DataFrame:
    """Per daily batch: ids inserted, ids updated, updated ids renamed, new genre strings, failure flag.

    Lines are reduced to (id, batch, name) and (id, batch, genre) distinct
    values first. An updated id is renamed when its batch names and the names
    staged just before it hold more than one distinct value together (NULL
    counting as a value), which is when some line's name differs from some
    staged name.
    """
    lines = title_merge_input(feeds)
    failed = sorted(failed_title_batches(feeds))
    per_batch = lines.groupBy(*TITLE_KEY, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    hist = _batch_history(per_batch, TITLE_KEY, failed)
    entries = _daily_entries(hist, TITLE_KEY)
    names = lines.select(*TITLE_KEY, "batch_id", "name").distinct()
    staged_entries = entries.where(F.col("staged"))
    own = staged_entries.join(names, [*TITLE_KEY, "batch_id"]).select(*TITLE_KEY, "batch_id", "name")
    before = staged_entries.join(
        names.withColumnRenamed("batch_id", "ref"), [*TITLE_KEY, "ref"]
    ).select(*TITLE_KEY, "batch_id", "name")
    renamed = (
        own.unionByName(before)
        .groupBy(*TITLE_KEY, "batch_id")
        .agg((F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).alias("n_names"))
        .where(F.col("n_names") > 1)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("renamed"))
    )
    counts = entries.groupBy("batch_id").agg(
        F.sum((~F.col("staged")).cast("int")).cast("bigint").alias("inserted"),
        F.sum(F.col("staged").cast("int")).cast("bigint").alias("updated"),
        F.max((F.col("staged") & (F.col("n") >= 2)).cast("int")).alias("_conflict"),
    )
    genres = lines.select(*TITLE_KEY, "batch_id", "genre").distinct()
    zero = F.lit(0).cast("bigint")
    return (
        counts.join(renamed, "batch_id", "left")
        .join(genres_new_per_batch(hist, genres), "batch_id", "left")
        .select(
            "batch_id",
            "inserted",
            "updated",
            F.coalesce("renamed", zero).alias("renamed"),
            F.coalesce("new_genres", zero).alias("new_genres"),
            (F.col("_conflict") == 1).alias("failed"),
        )
    )


def genres_new_per_batch(hist: DataFrame, genres: DataFrame) -> DataFrame:
    """Per daily batch, distinct genre values of its lines that no staged row held just before it.

    A staged id holds one set of genres between successful batches that touch
    it: the genres of the lines that first staged it, then the genre of each
    later update. Each such span adds +1 to its genres at its start and -1
    at the next update; a running sum per genre over batch ids tells whether
    any staged row held the genre before a batch. ``hist`` is the per-id
    batch history and ``genres`` the distinct (id, batch, genre) values. The
    sweep keeps at most one row per (genre, batch), never one per pair of
    titles.
    """
    ok_entries = F.filter("hist", lambda h: h["ok"])
    spans = hist.select(*TITLE_KEY, F.posexplode(ok_entries).alias("i", "e"), ok_entries.alias("okh")).select(
        *TITLE_KEY,
        F.col("e.batch_id").alias("start"),
        F.get(F.col("okh"), F.col("i") + 1)["batch_id"].alias("stop"),
    )
    span_rows = (
        spans.join(genres.withColumnRenamed("batch_id", "start"), [*TITLE_KEY, "start"])
        .select("genre", "start", "stop")
        .distinct()
    )
    deltas = span_rows.select("genre", F.col("start").alias("batch_id"), F.lit(1).alias("d")).unionByName(
        span_rows.where(F.col("stop").isNotNull()).select("genre", F.col("stop").alias("batch_id"), F.lit(-1).alias("d"))
    )
    per_genre_batch = deltas.groupBy("genre", "batch_id").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("genre").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # From this batch until the next delta, the genre is staged when the running sum is positive.
    held = per_genre_batch.select("genre", "batch_id", (F.sum("d").over(w) > 0).alias("held"))
    seen = genres.where(F.col("batch_id") > 0).select("batch_id", "genre").distinct()
    # For each (batch, genre) seen, the latest delta strictly before the batch
    # (at most one per earlier batch, so bounded by the schedule).
    held_before = (
        seen.alias("s")
        .join(
            held.alias("h"),
            F.col("s.genre").eqNullSafe(F.col("h.genre")) & (F.col("h.batch_id") < F.col("s.batch_id")),
            "left",
        )
        .groupBy(F.col("s.batch_id").alias("batch_id"), F.col("s.genre").alias("genre"))
        .agg(F.max(F.struct(F.col("h.batch_id"), F.col("h.held"))).alias("last"))
    )
    return (
        held_before.where(F.col("last.held").isNull() | ~F.col("last.held"))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_genres"))
    )


# DuckDB SQL stating what the feed reports return, over the tables registered as views.

USER_ACTIVITY_PROFILE_SQL = (
    "WITH " + RATING_LINES_CTE
    + """
SELECT user_id, count(*) AS n_lines, count(DISTINCT anime_id) AS n_titles, count(rating) AS n_scored,
  CAST(CASE WHEN count(rating) > 0 THEN sum(rating) // count(rating) END AS INTEGER) AS avg_rating,
  min(batch_id) AS first_batch
FROM valid GROUP BY user_id
"""
)

RATING_SCORE_HISTOGRAM_SQL = (
    "WITH " + RATING_LINES_CTE
    + "SELECT anime_id, rating, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM valid GROUP BY anime_id, rating"
)

LATE_FILE_REPORT_SQL = r"""
WITH files AS (
  SELECT 'rating' AS source, file_name, max(landed_at) AS landed_at, regexp_extract(file_name, '^(.*/)', 1) AS folder
  FROM rating_feed GROUP BY file_name
  UNION ALL
  SELECT 'title', file_name, max(landed_at), regexp_extract(file_name, '^(.*/)', 1) FROM title_feed GROUP BY file_name
)
SELECT f.source, f.file_name, s.batch_id, s.as_of, f.landed_at,
  CAST(date_diff('second', s.as_of, f.landed_at) AS BIGINT) AS delay_seconds
FROM files f JOIN load_schedule s
  ON (f.source = 'rating' AND s.ratings_folder = f.folder) OR (f.source = 'title' AND s.titles_folder = f.folder)
WHERE f.landed_at > s.as_of
"""

REDELIVERED_FILE_REPORT_SQL = r"""
WITH per_line AS (
  SELECT file_name, line_no, count(*) AS n,
    count(DISTINCT (user_id, anime_id, rating, landed_at)) > 1 AS differs
  FROM rating_feed GROUP BY file_name, line_no
)
SELECT file_name, count(*) AS distinct_lines, CAST(sum(n) AS BIGINT) AS listed_rows, bool_or(differs) AS conflicting
FROM per_line GROUP BY file_name HAVING max(n) > 1
"""

TITLE_LINES_CTE = r"""
title_lines AS (SELECT DISTINCT * FROM title_feed),
titles AS (
  SELECT s.batch_id, l.file_name, l.line_no, l.name, l.genre,
    nullif(regexp_extract(trim(replace(replace(l.anime_id, chr(13), ''), chr(10), '')), '^0*([0-9]+)$', 1), '') AS anime_id
  FROM title_lines l JOIN load_schedule s ON s.titles_folder = regexp_extract(l.file_name, '^(.*/)', 1)
)
"""

HOT_TITLE_SKEW_REPORT_SQL = (
    "WITH " + RATING_LINES_CTE
    + """,
per_title AS (SELECT anime_id, count(*) AS n_lines FROM valid GROUP BY anime_id)
SELECT anime_id, n_lines, n_lines / (SELECT sum(n_lines) FROM per_title) AS share
FROM per_title ORDER BY n_lines DESC, anime_id LIMIT 20
"""
)

SELECT_DISTINCT_RATING_LINES_SQL = (
    "WITH " + RATING_LINES_CTE
    + "SELECT batch_id, user_id, anime_id, rating, count(*) AS n_lines FROM valid GROUP BY batch_id, user_id, anime_id, rating"
)

DISTINCT_GENRE_STRINGS_SQL = (
    "WITH " + TITLE_LINES_CTE
    + "SELECT genre, min(batch_id) AS first_batch, count(DISTINCT anime_id) AS n_titles FROM titles "
    + "WHERE anime_id IS NOT NULL GROUP BY genre"
)

CHECK_TITLE_KEY_CONFLICTS_SQL = (
    "WITH " + TITLE_LINES_CTE
    + """
SELECT batch_id, anime_id, count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n_names,
  count(*) AS n_lines
FROM titles WHERE anime_id IS NOT NULL GROUP BY batch_id, anime_id
HAVING count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) >= 2
"""
)

SAME_TITLE_NAME_GROUPS_SQL = (
    "WITH " + TITLE_LINES_CTE
    + """,
latest AS (
  SELECT anime_id, arg_max(name, batch_id * 1000000000 + line_no) AS name
  FROM titles WHERE anime_id IS NOT NULL GROUP BY anime_id
)
SELECT name, count(*) AS n_ids FROM latest WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""
)
