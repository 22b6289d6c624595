"""Accounting for landed feed lines: each row of both feeds gets exactly one outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.ids import id_is_valid
from ratehouse.plans.history import LoadHistory
from ratehouse.plans.staging import Feeds
from ratehouse.session import ensure_checkpoint_dir
from ratehouse.sources.feeds import LINE_KEY, TITLE_FIELDS, rating_reject_reason, with_batch

LOADED, REPEATED = "loaded", "repeated"


def line_outcomes(feeds: Feeds, history: LoadHistory) -> DataFrame:
    """Each landed line once: source, batch_id, outcome, n_listed, file_name, line_no, fields.

    Outcomes, the first that applies: no_batch (the file is in no batch's folder), invalid
    (an id or score breaks its rule), failed_batch, loaded. ``fields`` has the line's fields
    as JSON unless it was loaded. Every further listing of a line is a repetition of it.
    """
    rating_fields = ["user_id", "anime_id", "rating"]
    parts = []
    for source, feed, folder, fields, invalid in (
        ("rating", "rating_feed", "ratings", rating_fields, rating_reject_reason(*map(F.col, rating_fields)).isNotNull()),
        ("title", "title_feed", "titles", ["anime_id", *TITLE_FIELDS], ~F.coalesce(id_is_valid(F.col("anime_id")), F.lit(False))),
    ):
        outcome = F.when(invalid, "invalid")
        kept = F.when(outcome.isNotNull() | F.col("batch_id").isNull() | F.col("batch_id").isin(sorted(history.failed)), F.to_json(F.struct(*fields)))
        lines = with_batch(feeds.table(feed), feeds.schedule, folder)
        failed = F.when(F.col("batch_id").isin(sorted(history.failed)), "failed_batch")
        judged = lines.select(
            F.lit(source).alias("source"),
            "batch_id",
            F.coalesce(F.when(F.col("batch_id").isNull(), "no_batch"), outcome, failed, F.lit(LOADED)).alias("outcome"),
            *LINE_KEY,
            kept.alias("fields"),
        )
        # Copies of a line agree in every column, so they are combined before the shuffle.
        parts.append(judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("n_listed")))
    ensure_checkpoint_dir(feeds.spark)
    return parts[0].unionByName(parts[1]).checkpoint()


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """source, batch_id, outcome, n_rows; for each source, n_rows adds up to the rows of its feed."""
    counted = outcomes.groupBy("source", "batch_id", "outcome").agg(
        F.count(F.lit(1)).alias("once"), F.sum(F.col("n_listed") - 1).alias("again")
    )
    each = F.array(
        F.struct(F.col("outcome"), F.col("once").alias("n_rows")), F.struct(F.lit(REPEATED).alias("outcome"), F.col("again").alias("n_rows"))
    )
    return (
        counted.select("source", "batch_id", F.inline(each))
        .groupBy("source", "batch_id", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where("n_rows > 0")
    )


def unloaded_lines(outcomes: DataFrame) -> DataFrame:
    """Lines that no load took, with the outcome and the fields as they landed."""
    return outcomes.where(F.col("outcome") != LOADED).drop("n_listed")
