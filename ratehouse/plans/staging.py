"""Staging: the full reload of batch 0 and the daily merges of later batches.

Staged ratings are keyed by ``(user_id, anime_id)`` and staged titles by
``anime_id``, both as normalised text. The state after any batch is computed
in closed form by :func:`ratehouse.operators.upsert.replay_merges`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.storage import written
from ratehouse.operators.upsert import (
    batch_conflicts,
    conflicts_with_staging,
    replay_merges,
    resolve_failed_batches,
)
from ratehouse.session import ensure_checkpoint_dir
from ratehouse.sources.feeds import TITLE_FIELDS, files_with_copies, rating_lines, read_table, title_lines

RATING_KEY = ["user_id", "anime_id"]
TITLE_KEY = ["anime_id"]


@dataclass
class Feeds:
    """The landed feeds of one tables folder, read lazily."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def schedule(self) -> DataFrame:
        return self.table("load_schedule")

    @cached_property
    def repeated_rating_files(self) -> DataFrame:
        """Rating files with a line listed more than once, found once per job."""
        return written(files_with_copies(self.table("rating_feed")), "repeated-files")

    @cached_property
    def rating_lines(self) -> DataFrame:
        """Valid rating lines of all batches (normalised; each line once)."""
        return rating_lines(self.table("rating_feed"), self.schedule, None, self.repeated_rating_files)

    @cached_property
    def title_lines(self) -> DataFrame:
        """Title lines with valid ids of all batches (each line once)."""
        return title_lines(self.table("title_feed"), self.schedule)

    @cached_property
    def schedule_folders(self) -> dict:
        """(ratings folder, titles folder) per scheduled batch, collected once with the clocks."""
        rows = self.schedule.select("batch_id", "ratings_folder", "titles_folder").collect()
        return {int(r["batch_id"]): (r["ratings_folder"], r["titles_folder"]) for r in rows}

    def batch_ratings(self, batch_id: int, columns: list[str]) -> DataFrame:
        """Valid rating lines of one batch; the folder prefix filter reaches the Parquet scan."""
        folder = self.schedule_folders[batch_id][0]
        feed = self.table("rating_feed").where(F.col("file_name").startswith(folder))
        return rating_lines(feed, self.schedule.where(F.col("batch_id") == batch_id), columns, self.repeated_rating_files)

    def batch_titles(self, batch_id: int, columns: list[str]) -> DataFrame:
        """Title lines of one batch with valid ids; the folder prefix filter reaches the Parquet scan."""
        folder = self.schedule_folders[batch_id][1]
        feed = self.table("title_feed").where(F.col("file_name").startswith(folder))
        return title_lines(feed, self.schedule.where(F.col("batch_id") == batch_id), columns)

    def ratings(self, columns: list[str]) -> DataFrame:
        """Valid rating lines reduced to ``columns`` before deduplication (a narrower shuffle)."""
        return rating_lines(self.table("rating_feed"), self.schedule, columns, self.repeated_rating_files)

    def titles(self, columns: list[str]) -> DataFrame:
        """Valid title lines reduced to ``columns`` before deduplication."""
        return title_lines(self.table("title_feed"), self.schedule, columns)

    def frozen(self, key: tuple, build) -> DataFrame:
        """``build()`` stored once per key, then reused.

        Failure resolution and replay both read the deduplicated merge input;
        storing it means the line deduplication runs once per job. Its columns
        repeat a lot, so Parquet takes a small part of a checkpoint's bytes, and
        each reader loads only the columns it needs.
        """
        if key not in self._cache:
            self._cache[key] = written(build(), str(key[0]))
        return self._cache[key]

    @cached_property
    def schedule_rows(self) -> dict:
        """Load clock per scheduled batch, collected once: one row per planned load."""
        return {int(r["batch_id"]): r["as_of"] for r in self.schedule.select("batch_id", "as_of").collect()}

    def last_batch(self) -> int:
        """Highest scheduled batch id."""
        return max(self.schedule_rows)

    def batch_clock(self, batch_id: int):
        if batch_id not in self.schedule_rows:
            raise ValueError(f"batch {batch_id} is not scheduled")
        return self.schedule_rows[batch_id]


def _upto(lines: DataFrame, batch: int | None) -> DataFrame:
    """Lines of scheduled batches up to ``batch``; the filter runs before the deduplication."""
    lines = lines.where(F.col("batch_id").isNotNull())
    return lines if batch is None else lines.where(F.col("batch_id") <= batch)


def rating_merge_input(feeds: Feeds, upto: int | None = None, only: int | None = None) -> DataFrame:
    """Rating lines of the full load and the daily batches to replay.

    ``only`` restricts the daily batches to one (a single merge onto the full load).
    """
    def build() -> DataFrame:
        lines = _upto(feeds.ratings(["batch_id", "as_of", *RATING_KEY, "rating"]), upto)
        return lines.where(F.col("batch_id").isin(0, only)) if only is not None else lines

    return feeds.frozen(("rating_merge_input", upto, only), build)


def title_merge_input(feeds: Feeds, upto: int | None = None, only: int | None = None) -> DataFrame:
    """Title lines of the full load and the daily batches to replay (frozen once per job)."""

    def build() -> DataFrame:
        lines = _upto(feeds.titles(["batch_id", "as_of", *TITLE_KEY, *TITLE_FIELDS]), upto)
        return lines.where(F.col("batch_id").isin(0, only)) if only is not None else lines

    return feeds.frozen(("title_merge_input", upto, only), build)


def staged_ratings(feeds: Feeds, upto: int | None = None, only: int | None = None) -> DataFrame:
    """Staged ratings after the full reload and the daily merges up to ``upto``.

    Columns: user_id, anime_id, rating, last_updated.
    """
    lines = rating_merge_input(feeds, upto, only)
    failed = resolve_failed_batches(lines.select("batch_id", *RATING_KEY), RATING_KEY)
    return replay_merges(lines, RATING_KEY, ["rating"], failed)


def staged_titles(feeds: Feeds, upto: int | None = None, only: int | None = None) -> DataFrame:
    """Staged titles after the full reload and the daily merges up to ``upto``.

    Columns: anime_id, name, genre, type, episodes, rating, members, last_updated.
    """
    lines = title_merge_input(feeds, upto, only)
    failed = resolve_failed_batches(lines.select("batch_id", *TITLE_KEY), TITLE_KEY)
    return replay_merges(lines, TITLE_KEY, TITLE_FIELDS, failed)


def failed_rating_batches(feeds: Feeds, upto: int | None = None) -> set[int]:
    lines = rating_merge_input(feeds, upto)
    return resolve_failed_batches(lines.select("batch_id", *RATING_KEY), RATING_KEY)


def failed_title_batches(feeds: Feeds, upto: int | None = None) -> set[int]:
    lines = title_merge_input(feeds, upto)
    return resolve_failed_batches(lines.select("batch_id", *TITLE_KEY), TITLE_KEY)


def full_load_ratings(feeds: Feeds) -> DataFrame:
    """Staged ratings of the full reload: batch 0 valid lines, never stamped."""
    return feeds.ratings(["batch_id", *RATING_KEY, "rating"]).where(F.col("batch_id") == 0).select(
        *RATING_KEY, "rating", F.lit(None).cast("timestamp_ntz").alias("last_updated")
    )


def full_load_titles(feeds: Feeds) -> DataFrame:
    """Staged titles of the full reload: batch 0 title lines with valid ids."""
    return feeds.title_lines.where(F.col("batch_id") == 0).select(
        *TITLE_KEY, *TITLE_FIELDS, F.lit(None).cast("timestamp_ntz").alias("last_updated")
    )


def merge_source_conflicts(feeds: Feeds) -> DataFrame:
    """Per daily batch, staged keys matched by two or more source lines of that batch.

    Columns: batch_id, feed ('rating' or 'title'), key (user and title joined by
    '|' for ratings), n_source.
    """
    # Conflicting keys are few (a key needs two lines in one daily batch), so
    # they are computed once, frozen with a checkpoint, and used twice.
    ensure_checkpoint_dir(feeds.spark)
    r_lines = rating_merge_input(feeds).select("batch_id", *RATING_KEY)
    t_lines = title_merge_input(feeds).select("batch_id", *TITLE_KEY)
    r_conf = batch_conflicts(r_lines, RATING_KEY).checkpoint(eager=True)
    t_conf = batch_conflicts(t_lines, TITLE_KEY).checkpoint(eager=True)
    r_failed = resolve_failed_batches(r_lines, RATING_KEY, r_conf)
    t_failed = resolve_failed_batches(t_lines, TITLE_KEY, t_conf)
    ratings = conflicts_with_staging(r_conf, r_failed).select(
        "batch_id",
        F.lit("rating").alias("feed"),
        F.concat_ws("|", "user_id", "anime_id").alias("key"),
        "n_source",
    )
    titles = conflicts_with_staging(t_conf, t_failed).select(
        "batch_id", F.lit("title").alias("feed"), F.col("anime_id").alias("key"), "n_source"
    )
    return ratings.unionByName(titles).withColumn("n_source", F.col("n_source").cast("bigint"))


def last_load_time(feeds: Feeds) -> DataFrame:
    """Greatest ``last_updated`` of staged ratings after every merge (NULL if none)."""
    return staged_ratings(feeds).agg(F.max("last_updated").alias("last_run_time"))
