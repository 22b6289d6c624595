"""Named jobs over a folder of landed tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per feed: ``rating_feed``,
``title_feed``, ``feed_lines``, ``directors`` and ``load_schedule``. Each
function returns a DataFrame; jobs that publish tables write them under the
warehouse root (see :func:`ratehouse.session.warehouse_root`) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.dates import CALENDAR_END
from ratehouse.plans import dimensions as dims
from ratehouse.plans import staging as stg
from ratehouse.plans.star import InitialStar
from ratehouse.plans.staging import Feeds


def _star(spark: SparkSession, tables_dir: str) -> InitialStar:
    """The first star schema computed from the feeds (for builders and checks)."""
    return InitialStar(Feeds(spark, tables_dir))


class PublishedStar:
    """The first star schema as published by the initial load, read back from the warehouse.

    Reports run over published tables, as a warehouse is meant to be used:
    the initial load runs once per tables folder (if no initial load is
    published yet), and every report afterwards only scans Parquet. Reads
    are pinned to the first successful initial load, so a second load
    started concurrently can never double the facts.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        from ratehouse.plans.pipelines import ensure_initial_load

        self.wh, self.run_id = ensure_initial_load(spark, tables_dir)

    def table(self, name: str) -> DataFrame:
        return self.wh.read(name, runs=[self.run_id])

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_movie")

    @property
    def measures(self) -> DataFrame:
        return self.facts.select("user_id", "movie_id", "rating", "view_count")

    @property
    def dim_genre(self) -> DataFrame:
        return self.table("dim_genre")

    @property
    def dim_movie(self) -> DataFrame:
        return self.table("dim_movie")

    @property
    def dim_user(self) -> DataFrame:
        return self.table("dim_user")

    @property
    def dim_director(self) -> DataFrame:
        return self.table("dim_director")


def _published(spark: SparkSession, tables_dir: str) -> PublishedStar:
    return PublishedStar(spark, tables_dir)


# --- feeds and staging ------------------------------------------------------


def normalise_rating_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating lines as typed rows: batch, line identity, normalised ids, integer score."""
    return Feeds(spark, tables_dir).rating_lines.drop("as_of")


def normalise_title_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title lines with valid ids: batch, line identity, normalised id, fields as given."""
    return Feeds(spark, tables_dir).title_lines.drop("as_of")


def staged_ratings_as_of_batch(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    """Staged ratings after the full reload and every daily merge up to ``batch`` (default: all)."""
    return stg.staged_ratings(Feeds(spark, tables_dir), batch)


def staged_titles_as_of_batch(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    """Staged titles after the full reload and every daily merge up to ``batch`` (default: all)."""
    return stg.staged_titles(Feeds(spark, tables_dir), batch)


def merge_rating_delta(spark: SparkSession, tables_dir: str, batch: int = 1) -> DataFrame:
    """Staged ratings of the full reload with one daily batch merged in, written as a new version."""
    merged = stg.staged_ratings(Feeds(spark, tables_dir), only=batch)
    wh, run = _publish(spark, tables_dir, "merge_rating_delta", {"stg_rating": merged})
    return wh.read_version("stg_rating", run.run_id)


def merge_title_delta(spark: SparkSession, tables_dir: str, batch: int = 1) -> DataFrame:
    """Staged titles of the full reload with one daily batch merged in, written as a new version."""
    merged = stg.staged_titles(Feeds(spark, tables_dir), only=batch)
    wh, run = _publish(spark, tables_dir, "merge_title_delta", {"stg_catalog": merged})
    return wh.read_version("stg_catalog", run.run_id)


def check_merge_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily batch, staged keys that several source lines would match."""
    return stg.merge_source_conflicts(Feeds(spark, tables_dir))


def last_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load stamp on staged ratings after every scheduled merge."""
    return stg.last_load_time(Feeds(spark, tables_dir))


# --- dimensions -------------------------------------------------------------


def date_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar key of each scheduled load clock on the default calendar, else NULL."""
    feeds = Feeds(spark, tables_dir)
    return dims.date_key_lookup(feeds.schedule, dims.build_dim_date(spark))


def extend_dim_date_through_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days after the default end through the latest scheduled load date."""
    feeds = Feeds(spark, tables_dir)
    return dims.extend_dim_date(spark, CALENDAR_END, dims.latest_load_date(feeds.schedule))


def build_view_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raters of each title in the full load, written as view_count."""
    wh, run = _publish(spark, tables_dir, "build_view_count", {"view_count": _star(spark, tables_dir).view_count})
    return wh.read_version("view_count", run.run_id)


def extend_dim_movie(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    """Title dimension after the daily extensions up to ``batch`` (default: all)."""
    return dims.extend_dim_movie(Feeds(spark, tables_dir), batch)


def extend_dim_user(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    """Seeded users plus raters first staged by daily batches up to ``batch``."""
    return dims.extend_dim_user(Feeds(spark, tables_dir), batch)


def extend_dim_genre(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    """Genre dimension after the daily extensions up to ``batch``."""
    return dims.extend_dim_genre(Feeds(spark, tables_dir), batch)


# --- facts and checks -------------------------------------------------------


def check_fact_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.operators.checks import check_primary_key

    return check_primary_key(_star(spark, tables_dir).facts, "fact_id")


def check_fact_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.operators.checks import check_foreign_keys

    star = _star(spark, tables_dir)
    return check_foreign_keys(
        star.facts,
        {
            "user_id": star.dim_user,
            "movie_id": star.dim_movie,
            "date_id": star.dim_date,
            "genre_id": star.dim_genre,
            "director_id": star.dim_director,
        },
    )


def next_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current maximum genre and fact keys; 0 for an empty table."""
    star = _star(spark, tables_dir)
    g = star.dim_genre.agg(F.coalesce(F.max("genre_id").cast("bigint"), F.lit(0).cast("bigint")).alias("max_key"))
    f = star.facts.agg(F.coalesce(F.max("fact_id"), F.lit(0).cast("bigint")).alias("max_key"))
    return g.select(F.lit("dim_genre").alias("table_name"), "max_key").unionByName(
        f.select(F.lit("fact_movie").alias("table_name"), "max_key")
    )


# --- reports ----------------------------------------------------------------


# --- feed quality and activity ----------------------------------------------


def _publish(spark: SparkSession, tables_dir: str, job: str, tables: dict[str, DataFrame], partition_by=None, check=None):
    """Write ``tables`` as one run of a standalone warehouse for ``job``; returns both.

    ``check(wh, run)`` may look at what was written; if it raises, nothing is published.
    """
    from ratehouse.plans.pipelines import warehouse_for

    wh = warehouse_for(spark, tables_dir, job)
    run = wh.start(job, None, None)
    try:
        for name, df in tables.items():
            wh.write(run, name, df, partition_by=(partition_by or {}).get(name))
        if check:
            check(wh, run)
    except Exception as exc:
        wh.finish(run, "failure", f"{job} failed", f"Error: {exc}")
        raise
    wh.finish(run, "success", f"{job} succeeded", f"Rows: {run.row_counts}")
    return wh, run


def reject_invalid_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rating lines with an invalid id or score, with the first failing field; written to quarantine."""
    from ratehouse.sources.feeds import rating_rejects

    feeds = Feeds(spark, tables_dir)
    wh, run = _publish(spark, tables_dir, "reject_invalid_rating_lines", {"quarantine_ratings": rating_rejects(feeds.table("rating_feed"))})
    return wh.read_version("quarantine_ratings", run.run_id)


def check_title_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans.feed_reports import title_key_conflicts

    return title_key_conflicts(Feeds(spark, tables_dir))


def check_feed_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans.feed_reports import feed_bounds

    feeds = Feeds(spark, tables_dir)
    return feed_bounds(feeds.table("title_feed"), feeds.table("rating_feed"))


def redelivered_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans.feed_reports import redelivered_files

    return redelivered_files(Feeds(spark, tables_dir).table("rating_feed"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans.feed_reports import late_files

    feeds = Feeds(spark, tables_dir)
    return late_files(feeds.table("rating_feed"), feeds.table("title_feed"), feeds.schedule)


def distinct_genre_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.distinct_genre_strings(Feeds(spark, tables_dir))


def select_distinct_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.select_distinct_rating_lines(Feeds(spark, tables_dir))


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.user_activity_profile(Feeds(spark, tables_dir))


def rating_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.rating_score_histogram(Feeds(spark, tables_dir))


def hot_title_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.hot_title_skew(Feeds(spark, tables_dir))


def same_title_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.same_title_name_groups(Feeds(spark, tables_dir))


def ratings_waiting_for_titles(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.ratings_waiting_for_titles(Feeds(spark, tables_dir), batch)


def staged_title_rating_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.staged_title_rating_means(Feeds(spark, tables_dir))


def rerating_activity_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.rerating_activity(Feeds(spark, tables_dir))


def title_changes_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import feed_reports

    return feed_reports.title_changes(Feeds(spark, tables_dir))


# --- load history -----------------------------------------------------------


# --- typed titles, audiences, inbox loads ------------------------------------


def load_typed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged titles as typed rows, written as dim_catalog; those that do not fit go to quarantine with the reason."""
    from ratehouse.plans.catalog import typed_catalog

    accepted, rejected = typed_catalog(stg.staged_titles(Feeds(spark, tables_dir)))
    wh, run = _publish(spark, tables_dir, "load_typed_catalog", {"dim_catalog": accepted, "quarantine_catalog": rejected})
    return wh.read_version("dim_catalog", run.run_id)


def segment_raters_by_taste(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Every rater's segment of similar taste and the distance from its centre; also writes each segment's centre and size."""
    from ratehouse.plans.segments import segment_raters, taste_profiles

    feeds = Feeds(spark, tables_dir)
    profiles, genres = taste_profiles(stg.staged_ratings(feeds), stg.staged_titles(feeds))
    raters, segments = segment_raters(profiles, k)
    names = F.array(*(F.lit(g) for g in genres)).cast("array<string>")
    segments = segments.withColumn("centre", F.map_from_arrays(names, "centre"))
    wh, run = _publish(spark, tables_dir, "segment_raters_by_taste", {"rater_segments": raters, "taste_segments": segments})
    return wh.read_version("rater_segments", run.run_id)


def rebuild_star_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all merged ratings and titles, rebuild the star from these tables and return its facts; none if the rebuild fails."""
    from ratehouse.operators.checks import LoadCheckError
    from ratehouse.plans.pipelines import warehouse_for
    from ratehouse.plans.rebuild import rebuild_star

    feeds = Feeds(spark, tables_dir)
    _publish(spark, tables_dir, "rebuild_star", {"stg_rating": stg.staged_ratings(feeds), "stg_catalog": stg.staged_titles(feeds)})
    wh = warehouse_for(spark, tables_dir, "rebuild_star")
    try:
        run = rebuild_star(wh, feeds.table("directors"), feeds.batch_clock(feeds.last_batch()))
    except LoadCheckError:
        return wh.read("fact_movie").limit(0)
    return wh.read_version("fact_movie", run.run_id)


# --- approximate and sampled ------------------------------------------------


def approx_distinct_raters_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import approximate

    return approximate.approx_distinct_raters_by_title(Feeds(spark, tables_dir))


def approx_rating_median_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import approximate

    return approximate.approx_rating_median_by_title(Feeds(spark, tables_dir))


def approx_top_titles_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import approximate

    return approximate.approx_top_titles_by_lines(Feeds(spark, tables_dir))


def sample_ratings_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratehouse.plans import approximate

    return approximate.sample_ratings_by_title(Feeds(spark, tables_dir))


# --- inbox CSV lines --------------------------------------------------------


# --- builders that publish a table ------------------------------------------


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default calendar 2010-01-01 to 2024-12-31, written as dim_date."""
    wh, run = _publish(spark, tables_dir, "build_dim_date", {"dim_date": dims.build_dim_date(spark)})
    return wh.read_version("dim_date", run.run_id)


def build_dim_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = dims.build_dim_director(Feeds(spark, tables_dir).table("directors"))
    wh, run = _publish(spark, tables_dir, "build_dim_director", {"dim_director": dim})
    return wh.read_version("dim_director", run.run_id)


def build_dim_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _publish(spark, tables_dir, "build_dim_genre", {"dim_genre": _star(spark, tables_dir).dim_genre})
    return wh.read_version("dim_genre", run.run_id)


def build_dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, run = _publish(spark, tables_dir, "build_dim_movie", {"dim_movie": _star(spark, tables_dir).dim_movie})
    return wh.read_version("dim_movie", run.run_id)


def build_initial_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fact snapshot, written partitioned by date and published once its keys are checked."""
    from ratehouse.plans.pipelines import check_facts

    star = _star(spark, tables_dir)
    dimensions = {t: getattr(star, t) for t in ("dim_user", "dim_movie", "dim_date", "dim_genre", "dim_director")}
    wh, run = _publish(
        spark,
        tables_dir,
        "build_initial_facts",
        {"fact_movie": star.facts},
        {"fact_movie": ["date_id"]},
        lambda wh, run: check_facts(wh, run, wh.read_version("fact_movie", run.run_id), dimensions),
    )
    return wh.read_version("fact_movie", run.run_id)


def create_warehouse_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every warehouse table empty and list the created columns with their Spark SQL types."""
    from ratehouse.plans.pipelines import warehouse_for
    from ratehouse.schemas import TABLES

    wh = warehouse_for(spark, tables_dir, "create_warehouse_schema")
    feeds = Feeds(spark, tables_dir)
    run = wh.start("create_warehouse_schema", None, feeds.batch_clock(0))
    for name, schema in TABLES.items():
        wh.write(run, name, spark.createDataFrame([], schema))
    wh.finish(run, "success", "Schema created", f"Tables: {', '.join(TABLES)}")
    rows = []
    for name in TABLES:
        created = spark.read.parquet(wh.version_path(name, run.run_id)).schema
        rows += [(name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(created.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


# --- pipelines --------------------------------------------------------------


def resume_interrupted_load(spark: SparkSession, tables_dir: str, published: set[int] | None = None) -> DataFrame:
    """Batches still to run after a stop, given the batches published so far (default 0..9)."""
    from ratehouse.plans.pipelines import batches_to_run

    done = set(range(10)) if published is None else set(published)
    return batches_to_run(Feeds(spark, tables_dir).schedule, done)


def load_staging_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reload of staging (ratings and titles of batch 0, invalid lines quarantined); returns staged ratings."""
    from ratehouse.plans.pipelines import load_staging_full as run_load
    from ratehouse.plans.pipelines import warehouse_for

    wh = warehouse_for(spark, tables_dir, "load_staging_full")
    run = run_load(wh, Feeds(spark, tables_dir))
    return wh.read_version("stg_rating", run.run_id)


def _first_day(spark: SparkSession, tables_dir: str):
    """A warehouse with the initial load and the first daily load published (resumes if present)."""
    from ratehouse.plans.pipelines import ensure_initial_load, load_daily

    wh, _ = ensure_initial_load(spark, tables_dir)
    feeds = Feeds(spark, tables_dir)
    first_daily = feeds.schedule.where(F.col("batch_id") > 0).agg(F.min("batch_id")).collect()[0][0]
    if first_daily is not None and int(first_daily) not in wh.published_batches():
        load_daily(wh, feeds, int(first_daily))
    return wh


def _schedule_warehouse(spark: SparkSession, tables_dir: str):
    """The warehouse after replaying the whole schedule (resumes after the last run)."""
    from ratehouse.plans.pipelines import replay_schedule, warehouse_for

    wh = warehouse_for(spark, tables_dir, "schedule")
    replay_schedule(wh, Feeds(spark, tables_dir))
    return wh


def load_initial_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the initial load; returns its run-log row (status, subject, body with row counts)."""
    wh = _first_day(spark, tables_dir)
    return wh.run_log().where(F.col("pipeline") == "load_initial")


def load_daily_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the first daily load after the initial one; returns its run-log row."""
    wh = _first_day(spark, tables_dir)
    return wh.run_log().where(F.col("pipeline") == "load_daily")


def append_daily_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts appended by the first daily load: the staged snapshot for its load date."""
    wh = _first_day(spark, tables_dir)
    daily = [r["run_id"] for r in wh.successful_runs() if r["pipeline"] == "load_daily"]
    return wh.read_version("fact_movie", daily[0]) if daily else wh.read("fact_movie").limit(0)


def replay_load_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the full load and every daily load in order; returns the run log."""
    return _schedule_warehouse(spark, tables_dir).run_log()


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit table of every load run of the replayed schedule."""
    return _schedule_warehouse(spark, tables_dir).run_log().select(
        "run_id", "pipeline", "batch_id", "as_of", "status", "subject", "body", "row_counts"
    )
