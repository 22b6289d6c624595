"""Load pipelines: full staging reload, initial star build, daily load and schedule replay.

Every pipeline run writes new table versions and then one run-log row (see
:mod:`ratehouse.plans.warehouse`). On any error it writes a ``failure`` row
with the error text, publishes nothing, and re-raises; the replay records
the failure and moves on to the next batch, never retrying a failed batch.

Inside a run, each table is written once and read back from its new
version, which cuts the lineage before the next step. A daily load writes
only what it adds: new facts and new dimension rows (dimensions and facts
are append tables), plus new versions of the two staging tables. Checks run
on the new rows only: a daily load appends one snapshot, so checking the
whole fact table each day would grow without bound.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import date_key
from ratehouse.functions.draws import DEFAULT_SEED, draw_release_year
from ratehouse.functions.ids import id_as_int
from ratehouse.operators.checks import (
    LoadCheckError,
    check_foreign_keys,
    check_primary_key,
    require_no_rows,
)
from ratehouse.operators.numbering import number_rows
from ratehouse.operators.upsert import CONFLICT_FLAG, merge_once
from ratehouse.plans import dimensions as dims
from ratehouse.plans.facts import fact_rows, number_facts, rating_title_pairs
from ratehouse.plans.staging import (
    RATING_KEY,
    TITLE_KEY,
    Feeds,
    full_load_ratings,
    full_load_titles,
)
from ratehouse.plans.star import InitialStar
from ratehouse.plans.warehouse import WHOLE_STAR, Run, Warehouse
from ratehouse.session import WAREHOUSE_ROOT_CONF, warehouse_root
from ratehouse.sources.feeds import TITLE_FIELDS, rating_rejects, title_rejects

FEED_TABLES = ["rating_feed", "title_feed", "directors", "load_schedule"]


def _feed_state(spark: SparkSession, tables_dir: str) -> str:
    """Names, sizes and change times of the feed tables' files, from any file system that Spark reads."""
    state = []
    for table in FEED_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            state += [f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}" for f in fs.listStatus(path)]
    return "\n".join(sorted(state))


def warehouse_for(spark: SparkSession, tables_dir: str, name: str = "schedule") -> Warehouse:
    """The warehouse ``name`` of one tables folder as it is now, under the session's warehouse root.

    Repeated calls find the same run log and resume instead of loading again.
    Once a feed file changes, they get a new warehouse, so no report answers
    from older feeds. Without a configured root each application has its own.
    """
    owner = "" if spark.conf.get(WAREHOUSE_ROOT_CONF, None) else spark.sparkContext.applicationId
    key = hashlib.sha1(f"{owner}|{tables_dir}|{_feed_state(spark, tables_dir)}".encode()).hexdigest()[:16]
    return Warehouse(spark, f"{warehouse_root(spark)}/{key}/{name}")


def _counts(run: Run) -> str:
    return ", ".join(f"{t}={n}" for t, n in sorted(run.row_counts.items()))


def run_load(wh: Warehouse, run: Run, subject: str, steps) -> Run:
    """Do ``steps(run)`` and publish its tables, or write the error to the run log, publish nothing and raise."""
    try:
        notes = steps(run) or ""
        wh.require_no_other_load(run)
    except Exception as exc:
        wh.finish(run, "failure", f"{subject} Failed", f"Error during data load: {exc}. Rows written: {_counts(run)}")
        raise
    wh.finish(run, "success", f"{subject} Successful", f"Data was loaded successfully. Rows: {_counts(run)}{notes}")
    return run


def _side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need each other's tables at the same time, as each is too small to fill a cluster.

    All of them end before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


# --- staging ----------------------------------------------------------------


def _write_staging(wh: Warehouse, run: Run, feeds: Feeds) -> None:
    wh.write(run, "stg_rating", full_load_ratings(feeds))
    wh.write(run, "stg_catalog", full_load_titles(feeds))
    _write_rejects(wh, run, feeds, 0)


def _write_rejects(wh: Warehouse, run: Run, feeds: Feeds, batch_id: int) -> None:
    """Quarantine the invalid lines of one batch; the folder prefix filters reach the Parquet scans."""
    ratings, titles = feeds.schedule_folders[batch_id]
    in_ratings, in_titles = F.col("file_name").startswith(ratings), F.col("file_name").startswith(titles)
    wh.write(run, "quarantine_ratings", rating_rejects(feeds.table("rating_feed").where(in_ratings)))
    wh.write(run, "quarantine_titles", title_rejects(feeds.table("title_feed").where(in_titles)))


def load_staging_full(wh: Warehouse, feeds: Feeds) -> Run:
    """Replace both staging tables with the full batch's valid lines; quarantine invalid lines."""
    run = wh.start("load_staging_full", 0, feeds.batch_clock(0))
    return run_load(wh, run, "Data Load", lambda r: _write_staging(wh, r, feeds))


def load_staging_from_csv(wh: Warehouse, spark: SparkSession, ratings_path: str, titles_path: str, as_of) -> Run:
    """Replace staging from CSV feed files: valid lines staged, invalid ones quarantined."""
    from ratehouse.functions.ids import normalise_id, parse_score, score_is_blank
    from ratehouse.sources.csv_files import read_rating_csv, read_title_csv
    from ratehouse.sources.feeds import invalid_titles, rating_reject_reason

    run = wh.start("load_staging_csv", 0, as_of)

    def steps(r: Run) -> None:
        raw = read_rating_csv(spark, ratings_path)
        typed = raw.select(
            normalise_id(F.col("user_id")).alias("user_id"),
            normalise_id(F.col("anime_id")).alias("anime_id"),
            parse_score(F.col("rating")).alias("rating"),
            score_is_blank(F.col("rating")).alias("_blank"),
        )
        valid = typed.where(
            F.col("user_id").isNotNull() & F.col("anime_id").isNotNull() & (F.col("rating").isNotNull() | F.col("_blank"))
        )
        wh.write(r, "stg_rating", valid.withColumn("last_updated", F.lit(None).cast("timestamp_ntz")))
        reason = rating_reject_reason(F.col("user_id"), F.col("anime_id"), F.col("rating"))
        rejects = raw.select(
            "file_name", F.lit(None).cast("bigint").alias("line_no"), "user_id", "anime_id", "rating", reason.alias("reason")
        ).where(F.col("reason").isNotNull())
        wh.write(r, "quarantine_ratings", rejects)
        raw_titles = read_title_csv(spark, titles_path).withColumn("line_no", F.lit(None).cast("bigint"))
        # CSV rows have no line number, so equal rows of a file are not taken for copies of one line.
        wh.write(r, "quarantine_titles", invalid_titles(raw_titles))
        titles = raw_titles.select(normalise_id(F.col("anime_id")).alias("anime_id"), *TITLE_FIELDS)
        wh.write(
            r,
            "stg_catalog",
            titles.where(F.col("anime_id").isNotNull()).withColumn("last_updated", F.lit(None).cast("timestamp_ntz")),
        )

    return run_load(wh, run, "Data Load", steps)


# --- initial star -----------------------------------------------------------


def load_initial(wh: Warehouse, feeds: Feeds, seed: int = DEFAULT_SEED, n_users: int = dims.SEEDED_USERS) -> Run:
    """Full staging reload plus every dimension, viewer counts and the first fact snapshot."""
    spark = feeds.spark
    run = wh.start("load_initial", 0, feeds.batch_clock(0))

    def steps(r: Run) -> str:
        _write_staging(wh, r, feeds)
        staged = wh.read_version("stg_rating", r.run_id), wh.read_version("stg_catalog", r.run_id)
        star = InitialStar(feeds, n_users=n_users, seed=seed, staged=staged)
        wh.write(r, "dim_user", star.dim_user)
        wh.write(r, "dim_date", dims.build_dim_date(spark, dims.warehouse_calendar_end(feeds.schedule)), max_of=["date_id"])
        wh.write(r, "dim_director", star.dim_director)
        wh.write(r, "dim_genre", star.dim_genre, max_of=["genre_id"])
        wh.write(r, "dim_movie", star.dim_movie)
        wh.write(r, "view_count", star.view_count)
        star.view_count = wh.read_version("view_count", r.run_id)
        wh.write(r, "fact_movie", star.facts, partition_by=["date_id"], max_of=["fact_id"])
        facts = wh.read_version("fact_movie", r.run_id)
        check_facts(wh, r, facts)
        return ""

    return run_load(wh, run, "Initial Data Load", steps)


def check_facts(wh: Warehouse, run: Run, new_facts: DataFrame, dimensions: dict[str, DataFrame] | None = None) -> None:
    """Primary and foreign keys of the new fact rows against ``dimensions``, by default those as of this run (one job)."""
    pk = check_primary_key(new_facts, "fact_id").select(
        F.lit("fact_id").alias("column"), F.col("fact_id").alias("value"), F.col("n_rows").alias("n_facts")
    )
    parents = {}
    for key, table in (("user_id", "dim_user"), ("movie_id", "dim_movie"), ("date_id", "dim_date"), ("genre_id", "dim_genre"), ("director_id", "dim_director")):
        parents[key] = dimensions[table] if dimensions else wh.current(table, run)
    require_no_rows(pk.unionByName(check_foreign_keys(new_facts, parents)), "a fact key is repeated or has no dimension row")


def ensure_initial_load(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> tuple[Warehouse, str]:
    """The shared warehouse of a tables folder with its initial load published; returns it and the run id.

    Runs the initial load only when none is published yet.
    """
    wh = warehouse_for(spark, tables_dir, "first_day")
    runs = [r["run_id"] for r in wh.successful_runs() if r["pipeline"] == "load_initial"]
    if not runs:
        runs = [load_initial(wh, Feeds(spark, tables_dir), seed).run_id]
    return wh, runs[0]


# --- daily load -------------------------------------------------------------


def initial_count(wh: Warehouse, table: str) -> int:
    """Draw bound for daily loads: the size of a dimension at the initial load, fixed afterwards."""
    for r in wh.successful_runs():
        if r["pipeline"] in WHOLE_STAR:
            return int(r["row_counts"][table])
    raise LoadCheckError("no initial load has been published")


def load_daily(wh: Warehouse, feeds: Feeds, batch_id: int, seed: int = DEFAULT_SEED) -> Run:
    """Merge one batch's deltas, extend titles, users, genres and calendar, append the fact snapshot."""
    spark = feeds.spark
    as_of = feeds.batch_clock(batch_id)
    run = wh.start("load_daily", batch_id, as_of)
    stamp = F.lit(as_of).cast("timestamp_ntz")

    def merge(r: Run, table: str, source: DataFrame, keys: list[str], values: list[str]) -> None:
        merged = merge_once(wh.read(table), source, keys, values, stamp, flag=True)
        wh.write(r, table, merged, refuse_if=CONFLICT_FLAG, refusal="a staged key is matched by several source lines")

    def add_movies(r: Run, stg_t: DataFrame) -> None:
        mid = id_as_int(F.col("anime_id"))
        pairs = stg_t.select("anime_id", "name").distinct()
        new_titles = pairs.join(wh.read("dim_movie").select("movie_id"), mid == F.col("movie_id"), "left_anti")
        names_per_id = F.count(F.lit(1)).over(Window.partitionBy("anime_id"))
        added = new_titles.select(
            mid.alias("movie_id"),
            F.col("name").alias("title"),
            draw_release_year(mid, seed).alias("release_year"),
            (names_per_id > 1).alias("_two_names"),
        )
        wh.write(r, "dim_movie", added, refuse_if="_two_names", refusal="a new title id has more than one name")

    def add_users(r: Run, stg_r: DataFrame) -> None:
        staged = stg_r.select(id_as_int(F.col("user_id")).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
        new_users = staged.join(wh.read("dim_user").select("user_id"), "user_id", "left_anti")
        wh.write(r, "dim_user", dims.user_rows(new_users, seed))

    def add_genres(r: Run, stg_t: DataFrame) -> None:
        known = wh.read("dim_genre").select(F.col("genre_name").alias("_k"))
        highest = int(wh.stat("dim_genre.max_genre_id") or 0)
        staged = stg_t.select(F.col("genre").alias("genre_name")).distinct()
        # Known strings use up their numbers too, so keys have gaps.
        numbered = number_rows(staged, [F.col("genre_name").asc_nulls_first()], "genre_id", start=highest)
        new_genres = numbered.join(known, F.col("genre_name").eqNullSafe(F.col("_k")), "left_anti")
        wh.write(r, "dim_genre", new_genres.select(F.col("genre_id").cast("int"), "genre_name"), max_of=["genre_id"])

    def extend_calendar(r: Run) -> None:
        end_key = wh.stat("dim_date.max_date_id")
        cal_end = dt.date(end_key // 10000, end_key // 100 % 100, end_key % 100) if end_key else None
        if cal_end is not None and as_of.date() > cal_end:
            wh.write(r, "dim_date", dims.extend_dim_date(spark, cal_end, as_of.date()), max_of=["date_id"])

    def append_facts(r: Run, stg_r: DataFrame, stg_t: DataFrame) -> None:
        """The snapshot of today's pairs that are not yet loaded today."""
        fresh_counts = stg_r.groupBy("anime_id").agg(F.count_distinct("user_id").alias("view_count")).select(
            id_as_int(F.col("anime_id")).alias("movie_id"), F.col("view_count").cast("int")
        )
        highest = int(wh.stat("fact_movie.max_fact_id") or 0)
        numbered = number_facts(rating_title_pairs(stg_r, stg_t, fresh_counts), start=highest)
        n_genres, n_directors = initial_count(wh, "dim_genre"), initial_count(wh, "dim_director")
        day = date_key(F.lit(as_of.date()))
        appended = fact_rows(numbered, day, n_genres, stamp, n_directors=n_directors, seed=seed)
        # A load's facts carry the date of its clock, so only loads of the same day can hold today's pairs.
        same_day = [x["run_id"] for x in wh.successful_runs() if x["as_of"] and x["as_of"].date() == as_of.date()]
        if same_day:
            today = wh.read("fact_movie", same_day).where(F.col("date_id") == day).select("user_id", "movie_id", "date_id")
            appended = appended.join(today, ["user_id", "movie_id", "date_id"], "left_anti")
        wh.write(r, "fact_movie", appended, partition_by=["date_id"], max_of=["fact_id"])

    def steps(r: Run) -> str:
        initial_count(wh, "dim_genre")  # raises before any work if there is no initial load
        _side_by_side(
            spark,
            lambda: merge(r, "stg_rating", feeds.batch_ratings(batch_id, [*RATING_KEY, "rating"]), RATING_KEY, ["rating"]),
            lambda: merge(r, "stg_catalog", feeds.batch_titles(batch_id, [*TITLE_KEY, *TITLE_FIELDS]), TITLE_KEY, TITLE_FIELDS),
            lambda: _write_rejects(wh, r, feeds, batch_id),
        )
        stg_r = wh.read_version("stg_rating", r.run_id)
        stg_t = wh.read_version("stg_catalog", r.run_id)
        _side_by_side(
            spark,
            lambda: append_facts(r, stg_r, stg_t),
            lambda: add_users(r, stg_r),
            lambda: add_movies(r, stg_t),
            lambda: add_genres(r, stg_t),
            lambda: extend_calendar(r),
        )
        check_facts(wh, r, wh.read_version("fact_movie", r.run_id))
        return ""

    return run_load(wh, run, "Daily Data Load", steps)


# --- schedule ---------------------------------------------------------------


def batches_to_run(schedule: DataFrame, published: set[int], attempted: set[int] | None = None) -> DataFrame:
    """Scheduled batches still to run after a stop, in run order.

    Loads run strictly in batch order and a failed batch is not retried, so
    the next batch is the one after the highest batch already attempted. If
    batch 0 was never published, everything runs again from batch 0.
    """
    attempted = set(published) | set(attempted or ())
    todo = schedule.select("batch_id", "kind", "as_of")
    if 0 in published and attempted:
        todo = todo.where(F.col("batch_id") > max(attempted))
    # The schedule has one row per planned load, so one ordered window over it is small.
    order = Window.orderBy("batch_id")
    return todo.withColumn("run_order", F.row_number().over(order).cast("int"))


def replay_schedule(wh: Warehouse, feeds: Feeds, seed: int = DEFAULT_SEED) -> DataFrame:
    """The initial load and every daily load in schedule order, resuming after a stop.

    A warehouse without an initial load gets the whole schedule in one pass; one that has
    some loads gets the rest load by load. Returns the run log. Failed daily batches are
    recorded and skipped; nothing can follow a failed initial load, so its error is raised.
    """
    from ratehouse.plans.replay import load_whole_schedule

    log = wh.current_rows()
    published = {int(r["batch_id"]) for r in log if r["status"] == "success" and r["batch_id"] is not None}
    attempted = {int(r["batch_id"]) for r in log if r["batch_id"] is not None}
    plan = [int(r["batch_id"]) for r in batches_to_run(feeds.schedule, published, attempted).orderBy("batch_id").collect()]
    if plan and plan[0] == 0:
        load_whole_schedule(wh, feeds, seed)
        return wh.run_log()
    for b in plan:
        try:
            load_daily(wh, feeds, b, seed)
        except Exception:
            continue
    return wh.run_log()
