"""Lines are shuffled only where some are listed twice, and once to merge them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ratehouse.operators.upsert import replay_merges
from ratehouse.sources.feeds import files_with_copies, rating_lines

FEED = "file_name string, line_no long, user_id string, anime_id string, rating string, landed_at timestamp_ntz"
SCHEDULE = "batch_id long, kind string, as_of timestamp_ntz, ratings_folder string, titles_folder string"
CLOCK = dt.datetime(2024, 12, 1)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_files_with_copies_are_deduplicated(spark):
    listed = [("a", 2), ("a", 3), ("a", 40_000), ("b", 2), ("b", 3), ("b", 3), ("c", None), ("c", None)]
    feed = spark.createDataFrame([(f"ratings/x/{f}", n, "1", "2", "7", CLOCK) for f, n in listed], FEED)
    schedule = spark.createDataFrame([(0, "full", CLOCK, "ratings/x/", "titles/x/")], SCHEDULE)
    repeated = files_with_copies(feed)
    assert sorted(r[0] for r in repeated.collect()) == ["ratings/x/b", "ratings/x/c"]
    found = rating_lines(feed, schedule, ["file_name", "line_no", "rating"], repeated)
    assert sorted((r[0][-1], r[1] or 0, r[2]) for r in found.collect()) == [
        ("a", 2, 7), ("a", 3, 7), ("a", 40_000, 7), ("b", 2, 7), ("b", 3, 7), ("c", 0, 7)
    ]


def test_merges_shuffle_lines_once(spark):
    rows = [(0, CLOCK, "1", "2", 5), (0, CLOCK, "1", "2", 6), (1, CLOCK, "1", "2", None), (1, CLOCK, "3", "2", 4)]
    lines = spark.createDataFrame(rows, "batch_id long, as_of timestamp_ntz, user_id string, anime_id string, rating int")
    merged = replay_merges(lines, ["user_id", "anime_id"], ["rating"])
    assert sorted(tuple(r)[:3] for r in merged.select("user_id", "rating", "last_updated").collect()) == [
        ("1", None, CLOCK), ("1", None, CLOCK), ("3", 4, CLOCK)
    ]
    assert shuffles(merged) == 1
