"""Id and score rules, repeatable draws and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratehouse.functions.dates import date_series
from ratehouse.functions.draws import draw_tier, uniform
from ratehouse.functions.ids import normalise_id, parse_score, score_is_valid
from ratehouse.plans.dimensions import build_dim_date


def test_id_rule(spark):
    cases = [
        ("7", "7"), ("07", "7"), (" 7", "7"), ("7\r", "7"), ("000", "0"), ("0", "0"),
        ("user-5", None), ("x" * 300, None), (None, None), ("", None), ("1 2", None), ("８", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(normalise_id(F.col("v"))).collect()]
    assert got == [e for _, e in cases]


def test_score_rule(spark):
    cases = [
        (None, None, True), ("", None, True), ("  ", None, True), ("7", 7, True), ("-1", -1, True),
        ("11", 11, True), ("0", 0, True), ("-2", -2, True), (" 7", None, False), ("8.0", None, False),
        ("bad", None, False), ("N/A", None, False), ("８", None, False), ("99999999999", None, False),
        ("7\r", None, False),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_score(F.col("v")), score_is_valid(F.col("v"))).collect()]
    assert got == [(v, ok) for _, v, ok in cases]


def test_draws_are_the_documented_values(spark):
    df = spark.range(1, 3).select(uniform("age", F.col("id")).alias("u"))
    assert [r[0] for r in df.collect()] == [0.18689734931103885, 0.6511947121471167]


def test_tier_shares_over_seeded_users(spark):
    users = spark.range(1, 73516).select(draw_tier(F.col("id")).alias("t"))
    counts = {r["t"]: r["count"] for r in users.groupBy("t").count().collect()}
    assert counts == {"Premium": 24129, "Standard": 32460, "Free": 16926}


def test_draws_do_not_depend_on_partitioning(spark):
    a = spark.range(1, 5000).select("id", uniform("genre", F.col("id")).alias("u"))
    b = spark.range(1, 5000).repartition(7).select("id", uniform("genre", F.col("id")).alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 5479
    row = cal.where(F.col("date_id") == 20240815).collect()[0]
    assert (row["year"], row["month"], row["day"], row["quarter"]) == (2024, 8, 15, 3)
    assert date_series(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0
