"""A tiny warehouse feed written as Parquet tables: the nine-rating golden case.

Every name and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

FULL = dt.datetime(2024, 12, 1)
FULL_LANDED = dt.datetime(2024, 12, 1, 0, 5)

TITLES = [
    ("1", "Alpha", "Action, Comedy", "TV", "12", "8.10", "1000"),
    ("2", "Beta", "Drama", "Movie", "1", "7.25", "500"),
    ("3", "Alpha", "Drama", "Special", "Unknown", "", "40"),
    ("10", "Gamma", None, "TV", "24", "6.00", "10"),
]
RATINGS = [
    ("1", "1", "7"), ("2", "1", "8"), ("2", "1", "8"), ("9", "1", "10"), ("1", "2", "-1"),
    ("2", "2", "-2"), ("3", "3", "4"), ("3", "10", ""), ("1", "77", "5"),
]
DAILY_TITLES = [("2", "Beta II", "Drama", "Movie", "1", "7.25", "600"), ("77", "Delta", "Sci-Fi", "TV", "13", "7.00", "20")]
DAILY_RATINGS = [("2", "1", "9"), ("10", "2", "6")]


def write_feeds(spark, daily_clock: dt.datetime) -> str:
    """Write the golden feeds; the daily batch runs at ``daily_clock``."""
    root = tempfile.mkdtemp(prefix="run-feeds-")
    day = daily_clock.strftime("%Y-%m-%d-%H")
    rating_rows = [
        ("ratings/2024-12-01/shard-000.csv", i + 2, u, a, r, FULL_LANDED) for i, (u, a, r) in enumerate(RATINGS)
    ] + [(f"ratings/{day}/shard-000.csv", i + 2, u, a, r, daily_clock) for i, (u, a, r) in enumerate(DAILY_RATINGS)]
    title_rows = [
        ("titles/2024-12-01/shard-000.csv", i + 2, *t, FULL_LANDED) for i, t in enumerate(TITLES)
    ] + [(f"titles/{day}/shard-000.csv", i + 2, *t, daily_clock) for i, t in enumerate(DAILY_TITLES)]
    spark.createDataFrame(
        rating_rows, "file_name string, line_no long, user_id string, anime_id string, rating string, landed_at timestamp_ntz"
    ).write.parquet(f"{root}/rating_feed.parquet")
    spark.createDataFrame(
        title_rows,
        "file_name string, line_no long, anime_id string, name string, genre string, type string, episodes string, "
        "rating string, members string, landed_at timestamp_ntz",
    ).write.parquet(f"{root}/title_feed.parquet")
    spark.createDataFrame(
        [(0, "full", FULL, "ratings/2024-12-01/", "titles/2024-12-01/"),
         (1, "daily", daily_clock, f"ratings/{day}/", f"titles/{day}/")],
        "batch_id long, kind string, as_of timestamp_ntz, ratings_folder string, titles_folder string",
    ).write.parquet(f"{root}/load_schedule.parquet")
    spark.createDataFrame([(1, "D1"), (2, "D2")], "director_id long, director_name string").write.parquet(
        f"{root}/directors.parquet"
    )
    spark.createDataFrame([], "file_name string, line_no long, text string").write.parquet(f"{root}/feed_lines.parquet")
    return root


def write_batches(spark, titles: dict[int, list[tuple]], ratings: dict[int, list[tuple]]) -> str:
    """Write feed tables with one folder per batch; batch b runs on 2024-12-01 plus b days."""
    root = tempfile.mkdtemp(prefix="run-feeds-")
    batches = sorted(set(titles) | set(ratings) | {0})
    clocks = {b: FULL + dt.timedelta(days=b, hours=2 if b else 0) for b in batches}
    title_rows = [
        (f"titles/b{b}/shard-000.csv", i + 2, *t, clocks[b]) for b in titles for i, t in enumerate(titles[b])
    ]
    rating_rows = [
        (f"ratings/b{b}/shard-000.csv", i + 2, *r, clocks[b]) for b in ratings for i, r in enumerate(ratings[b])
    ]
    spark.createDataFrame(
        title_rows,
        "file_name string, line_no long, anime_id string, name string, genre string, type string, episodes string, "
        "rating string, members string, landed_at timestamp_ntz",
    ).write.parquet(f"{root}/title_feed.parquet")
    spark.createDataFrame(
        rating_rows, "file_name string, line_no long, user_id string, anime_id string, rating string, landed_at timestamp_ntz"
    ).write.parquet(f"{root}/rating_feed.parquet")
    spark.createDataFrame(
        [(b, "full" if b == 0 else "daily", clocks[b], f"ratings/b{b}/", f"titles/b{b}/") for b in batches],
        "batch_id long, kind string, as_of timestamp_ntz, ratings_folder string, titles_folder string",
    ).write.parquet(f"{root}/load_schedule.parquet")
    spark.createDataFrame([(1, "D1")], "director_id long, director_name string").write.parquet(f"{root}/directors.parquet")
    spark.createDataFrame([], "file_name string, line_no long, text string").write.parquet(f"{root}/feed_lines.parquet")
    return root
