"""Dense ordered keys without a single-partition window."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ratehouse.operators import numbering
from ratehouse.operators.numbering import number_held_rows, number_rows


def test_numbering_follows_text_order_and_offset(spark):
    rnd = random.Random(3)
    rows = [(str(rnd.randint(1, 300)), str(rnd.randint(1, 50)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "u string, a string, tie int").repartition(5)
    out = number_rows(df, [F.col("u"), F.col("a"), F.col("tie")], "rid", start=100, num_partitions=6)
    got = [(r["u"], r["a"], r["tie"], r["rid"]) for r in out.orderBy("rid").collect()]
    expected = [(u, a, t, 101 + i) for i, (u, a, t) in enumerate(sorted(rows))]
    assert got == expected


def test_numbering_empty_input(spark):
    df = spark.createDataFrame([], "u string")
    assert number_rows(df, [F.col("u")], "rid").count() == 0


def test_plan_has_no_unpartitioned_window(spark):
    df = spark.range(100).withColumn("k", F.col("id").cast("string"))
    out = number_rows(df, [F.col("k")], "rid")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_rows_held_by_many_batches_are_numbered_as_if_repeated(spark, monkeypatch):
    monkeypatch.setattr(numbering, "GROUP_ROWS", 7)
    monkeypatch.setattr(numbering, "TASK_ROWS", 100)
    rnd = random.Random(5)
    # Batch 3 numbers rows but adds none of them.
    rows = [(f"{i:03}", rnd.randint(0, 4), rnd.randint(1, 6), rnd.randint(1, 2), rnd.randint(0, 1)) for i in range(150)]
    df = spark.createDataFrame(rows, "u string, since int, until int, n long, odd int").repartition(3)
    batches = [0, 1, 3, 4, 5]
    held = {b: (F.col("since") <= b) & (F.col("until") > b) for b in batches}
    added = {b: held[b] & F.lit(b != 3) & (F.col("odd") == b % 2) for b in batches}
    numbered, counts = number_held_rows(df, [F.col("u")], F.col("n"), held, added, "key")
    assert numbered.rdd.getNumPartitions() > 1

    expected, start = [], 0
    for b in batches:
        held_now = [(u, odd) for u, since, until, n, odd in rows if since <= b < until for _ in range(n)]
        new = [(start + i, b, u) for i, (u, odd) in enumerate(held_now, 1) if b != 3 and odd == b % 2]
        expected += new
        assert counts[b] == len(new)
        start = new[-1][0] if new else start
    assert sorted((r["key"], r["batch_id"], r["u"]) for r in numbered.collect()) == expected
