"""Schedule replay: resume after a stop, never run a batch twice."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ratehouse import queries as Q
from ratehouse.plans.pipelines import batches_to_run, load_initial, replay_schedule
from ratehouse.plans.staging import Feeds
from ratehouse.plans.warehouse import LoadRuleError, Warehouse
from tests.fixtures import write_batches, write_feeds


def test_resume_lists_batches_after_the_last_published(spark, data_dir):
    rows = Q.resume_interrupted_load(spark, f"{data_dir}/sf0.001").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in rows] == list(range(10, 50))
    assert [r["run_order"] for r in rows] == list(range(1, 41))


def test_resume_after_a_failed_batch_skips_it(spark, data_dir):
    schedule = spark.read.parquet(f"{data_dir}/sf0.001/load_schedule.parquet")
    ids = [r["batch_id"] for r in batches_to_run(schedule, {0, 1, 2}, {3}).orderBy("batch_id").collect()]
    assert ids[0] == 4
    everything = [r["batch_id"] for r in batches_to_run(schedule, set()).orderBy("batch_id").collect()]
    assert everything[0] == 0 and len(everything) == 50


def test_second_initial_load_replaces_the_first(spark):
    feeds = Feeds(spark, write_feeds(spark, dt.datetime(2024, 12, 2, 2)))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    for _ in range(2):
        load_initial(wh, feeds, n_users=3)
        assert (wh.read("fact_movie").count(), wh.read("dim_user").count()) == (7, 3)


def test_overlapping_load_is_refused(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    first, second = wh.start("a", 1, None), wh.start("b", 1, None)
    wh.require_no_other_load(first)
    wh.finish(first, "success", "", "")
    with pytest.raises(LoadRuleError):
        wh.require_no_other_load(second)


def test_invalid_lines_are_quarantined_and_subfolders_belong_to_their_batch(spark):
    titles = [("1", "Alpha", "Drama", "TV", "1", "5.00", "9"), ("x", "Bad id", "Drama", "TV", "1", "5.00", "9")]
    root = write_batches(spark, {0: titles, 1: titles[1:]}, {0: [("1", "1", "5")], 1: [("1", "1", "bad"), ("2", "1", "7")]})
    below = spark.createDataFrame(
        [("ratings/b0/late/shard-001.csv", 2, "3", "1", "6", dt.datetime(2024, 12, 1))],
        spark.read.parquet(f"{root}/rating_feed.parquet").schema,
    )
    below.write.mode("append").parquet(f"{root}/rating_feed.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-"))
    replay_schedule(wh, Feeds(spark, root))
    assert sorted(r["file_name"] for r in wh.read("quarantine_titles").collect()) == [f"titles/b{b}/shard-000.csv" for b in (0, 1)]
    assert [r["reason"] for r in wh.read("quarantine_ratings").collect()] == ["rating"]
    assert {r["user_id"] for r in wh.read("stg_rating").collect()} == {"1", "2", "3"}
