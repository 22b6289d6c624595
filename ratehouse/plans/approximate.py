"""Approximate per-title statistics and a repeatable stratified sample.

Sketches keep per-group state bounded, so a title holding a large share of
all lines costs no more than any other: HyperLogLog++ for distinct raters,
a quantile digest for medians, and a frequent-items summary for heavy
hitters. All are partial aggregates combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.draws import DEFAULT_SEED, uniform
from ratehouse.plans.staging import RATING_KEY, Feeds

DRAW_RANGES = 4096

def approx_distinct_raters_by_title(feeds: Feeds, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per title over all valid lines (HyperLogLog++, relative sd ``rsd``)."""
    lines = feeds.ratings(RATING_KEY)
    return lines.groupBy("anime_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_approx")
    )


def approx_rating_median_by_title(feeds: Feeds, accuracy: int = 10000) -> DataFrame:
    """Approximate median score per title with a scored line; rank error at most n / ``accuracy``."""
    lines = feeds.ratings(["anime_id", "rating"]).where(F.col("rating").isNotNull())
    return lines.groupBy("anime_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating")
    )


def approx_top_titles_by_lines(feeds: Feeds, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least ``min_share`` of valid lines, with their line counts.

    A frequent-items summary (bounded to about 1 / support counters) proposes
    candidates in one pass; support is half the target share, so every title
    at the target is proposed. The candidates, at most a few hundred ids, are
    then counted exactly and kept when they reach the share.
    """
    lines = feeds.ratings(["anime_id"])
    found = lines.stat.freqItems(["anime_id"], support=min_share / 2).collect()[0][0]
    candidates = sorted(c for c in found if c is not None)
    if not candidates:
        return lines.sparkSession.createDataFrame([], "anime_id string, est_lines bigint")
    # One aggregate gives each candidate's exact count and, in the NULL group, all other lines.
    grouped = (
        lines.groupBy(F.when(F.col("anime_id").isin(candidates), F.col("anime_id")).alias("anime_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    total = sum(r["n"] for r in grouped)
    heavy = [(r["anime_id"], int(r["n"])) for r in grouped if r["anime_id"] is not None and r["n"] >= min_share * total]
    return lines.sparkSession.createDataFrame(heavy, "anime_id string, est_lines bigint")


def sample_ratings_by_title(feeds: Feeds, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable sample of valid rating lines, ``fraction`` of each title.

    Every line gets a uniform draw keyed by its identity (the same seed gives
    the same sample whatever the partitioning). A title of ``n`` lines keeps
    those with the smallest draws, ``n * fraction`` of them, rounded up or
    down by a draw of the title. Counts per title and range of draws tell
    which ranges are needed, so only few of a hot title's lines are ranked.
    """
    lines = feeds.ratings(["file_name", "line_no", *RATING_KEY, "rating"]).withColumn(
        "_u", uniform("sample", F.concat_ws("|", "file_name", F.col("line_no").cast("string")), seed)
    )
    lines = lines.withColumn("_range", F.floor(F.col("_u") * DRAW_RANGES))
    title = Window.partitionBy("anime_id")
    earlier = title.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.floor(F.sum("_n").over(title) * fraction + uniform("sample_share", F.col("anime_id"), seed))
    room = (
        lines.groupBy("anime_id", "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("anime_id", "_range", (wanted - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_room"))
        .where(F.col("_room") > 0)
    )
    nth = F.row_number().over(Window.partitionBy("anime_id", "_range").orderBy("_u", "file_name", "line_no"))
    return (
        lines.join(room, ["anime_id", "_range"])
        .withColumn("_nth", nth)
        .where(F.col("_nth") <= F.col("_room"))
        .select("file_name", "line_no", "user_id", "anime_id", "rating")
    )
