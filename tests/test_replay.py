"""A schedule loaded in one pass leaves what loads one after another leave; the feeds are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ratehouse.plans.pipelines import load_daily, load_initial, replay_schedule
from ratehouse.plans.staging import Feeds
from ratehouse.plans.warehouse import Warehouse
from tests.fixtures import write_batches

TITLES = {
    0: [("1", "Alpha", "Drama", "TV", "1", "5.00", "9"), ("2", "Beta", None, "TV", "1", "5.00", "9"), ("2", "Beta", "Drama", "TV", "2", "", "9")],
    1: [("3", "Gamma", "Comedy", "TV", "1", "5.00", "9")],
    2: [("3", "Gamma", "Action", "TV", "1", "5.00", "9"), ("4", "Delta", "Crime", "TV", "1", "5.00", "9")],
    3: [("3", "x", "Lost", "TV", "1", "5.00", "9"), ("3", "y", "Lost", "TV", "1", "5.00", "9")],
    4: [("1", "Alpha II", "Zoo", "TV", "1", "5.00", "9")],
}
RATINGS = {
    0: [("1", "1", "7"), ("1", "1", "8"), ("2", "2", ""), ("99999", "1", "5"), ("3", "3", "4"), ("bad", "1", "1")],
    1: [("1", "1", "9"), ("5", "2", "6")],
    2: [("6", "4", "2"), ("5", "2", "7"), ("7", "1", "x")],
    3: [("8", "1", "2")],
    4: [("80000", "2", "3")],
}


def _feeds(spark) -> Feeds:
    """Batches 1 and 2 run on the same day, and batch 3 fails."""
    root = write_batches(spark, TITLES, RATINGS)
    schedule = spark.read.parquet(f"{root}/load_schedule.parquet")
    moved = schedule.withColumn("as_of", F.when(F.col("batch_id") == 2, F.lit(dt.datetime(2024, 12, 2, 9))).otherwise(F.col("as_of")))
    rows = spark.createDataFrame(moved.collect(), schedule.schema)
    rows.write.mode("overwrite").parquet(f"{root}/load_schedule.parquet")
    return Feeds(spark, root)


def _rows(wh: Warehouse, table: str) -> Counter:
    return Counter(tuple(r) for r in wh.read(table).collect())


def test_one_pass_equals_single_loads(spark):
    feeds = _feeds(spark)
    single, at_once = (Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-")) for _ in range(2))
    load_initial(single, feeds)
    for b in range(1, 5):
        try:
            load_daily(single, feeds, b)
        except Exception:
            assert b == 3
    log = replay_schedule(at_once, feeds).orderBy("seq").collect()
    assert [(r["batch_id"], r["status"]) for r in log] == [(0, "success"), (1, "success"), (2, "success"), (3, "failure"), (4, "success")]
    assert "two names" in log[3]["body"] or "several lines" in log[3]["body"]
    expected = {r["batch_id"]: r["row_counts"].get("fact_movie") for r in single.run_log().collect() if r["status"] == "success"}
    assert {r["batch_id"]: r["row_counts"]["fact_movie"] for r in log if r["status"] == "success"} == expected
    for table in ("stg_rating", "stg_catalog", "dim_user", "dim_date", "dim_director", "dim_genre", "dim_movie", "view_count", "fact_movie"):
        assert _rows(at_once, table) == _rows(single, table), table
    quarantined = {(r["file_name"], r["line_no"]) for r in at_once.read("quarantine_ratings").collect()}
    assert quarantined == {("ratings/b0/shard-000.csv", 7), ("ratings/b2/shard-000.csv", 4)}


def test_loads_go_on_after_one_pass(spark):
    feeds = _feeds(spark)
    whole, parts = (Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-")) for _ in range(2))
    replay_schedule(whole, feeds)
    early = Feeds(spark, feeds.tables_dir)
    early._cache["load_schedule"] = feeds.schedule.where("batch_id <= 1")
    replay_schedule(parts, early)
    assert parts.published_batches() == {0, 1}
    replay_schedule(parts, feeds)
    assert parts.published_batches() == {0, 1, 2, 4}
    assert _rows(parts, "fact_movie") == _rows(whole, "fact_movie")
