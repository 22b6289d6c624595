"""Plan shape: no Python UDFs, no single-partition window over facts, pruned and pushed-down scans."""

from __future__ import annotations

from ratehouse import queries as Q
from ratehouse.plans.star import InitialStar
from ratehouse.plans.staging import Feeds


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_has_no_window(spark, data_dir):
    star = InitialStar(Feeds(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan_of(star.facts.select("fact_id", "genre_id"))


def _formatted(spark, df) -> str:
    return df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_feed_scan_reads_only_needed_columns(spark, data_dir):
    formatted = _formatted(spark, Q.user_activity_profile(spark, f"{data_dir}/sf0.001"))
    feed_scans = [line for line in formatted.splitlines() if "ReadSchema" in line and "user_id" in line]
    assert feed_scans and all("landed_at" not in line for line in feed_scans)


def test_batch_filter_reaches_below_the_deduplication(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    df = feeds.ratings(["batch_id", "user_id"]).where("batch_id = 0")
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dedupe = next(i for i, line in enumerate(lines) if "Aggregate [" in line)
    batch_filter = [i for i, line in enumerate(lines) if "Filter" in line and "= 0)" in line and "batch_id" in line]
    assert batch_filter and min(batch_filter) > dedupe


def test_staged_rows_become_facts_without_reading_a_feed_again(spark, data_dir, monkeypatch):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    whole = InitialStar(feeds)
    staged = whole.ratings.select("user_id", "anime_id", "rating").localCheckpoint(), whole.titles.select("anime_id", "name", "genre").localCheckpoint()
    expected = whole.facts.agg({"fact_id": "sum", "*": "count"}).first()
    monkeypatch.setattr(Feeds, "ratings", None)
    monkeypatch.setattr(Feeds, "titles", None)
    assert InitialStar(feeds, staged=staged).facts.agg({"fact_id": "sum", "*": "count"}).first() == expected
