"""Closed-form merge replay against a brute-force sequence of merges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ratehouse.operators.upsert import (
    MergeConflictError,
    merge_once,
    replay_merges,
    resolve_failed_batches,
)

KEYS = ["user_id", "anime_id"]


def brute_force(lines):
    """Apply batches one by one with the merge rules; returns (rows, failed batches)."""
    by_batch = {}
    for b, t, u, a, r in lines:
        by_batch.setdefault(b, []).append((u, a, r, t))
    staged = [[u, a, r, None] for u, a, r, _ in by_batch.get(0, [])]
    failed = set()
    for b in sorted(k for k in by_batch if k > 0):
        src = by_batch[b]
        keys_staged = {(u, a) for u, a, _, _ in staged}
        per_key = {}
        for u, a, r, t in src:
            per_key.setdefault((u, a), []).append((r, t))
        if any(len(v) > 1 and k in keys_staged for k, v in per_key.items()):
            failed.add(b)
            continue
        for row in staged:
            hit = per_key.get((row[0], row[1]))
            if hit:
                row[2], row[3] = hit[0][0], hit[0][1]
        for (u, a), v in per_key.items():
            if (u, a) not in keys_staged:
                staged.extend([u, a, r, t] for r, t in v)
    return sorted((tuple(r) for r in staged), key=_order), failed


def _order(row):
    return tuple((v is not None, v) for v in row)


def random_lines(seed):
    rnd = random.Random(seed)
    lines = []
    for b in range(0, 6):
        clock = dt.datetime(2024, 12, 1 + b, 2)
        for _ in range(rnd.randint(0, 12)):
            u, a = str(rnd.randint(1, 4)), str(rnd.randint(1, 3))
            r = rnd.choice([None, -1, 1, 5, 10])
            lines.append((b, clock, u, a, r))
    return lines


@pytest.mark.parametrize("seed", range(12))
def test_replay_matches_sequential_merges(spark, seed):
    lines = random_lines(seed)
    df = spark.createDataFrame(lines, "batch_id long, as_of timestamp_ntz, user_id string, anime_id string, rating int")
    failed = resolve_failed_batches(df.select("batch_id", *KEYS), KEYS)
    got = sorted((tuple(r) for r in replay_merges(df, KEYS, ["rating"], failed).collect()), key=_order)
    expected, expected_failed = brute_force(lines)
    assert failed == expected_failed
    assert got == expected


def test_merge_once_rules(spark):
    target = spark.createDataFrame(
        [("1", "1", 7, None), ("1", "1", 7, None), ("2", "1", 8, None)],
        "user_id string, anime_id string, rating int, last_updated timestamp_ntz",
    )
    # a matched key set to NULL, a new key given twice, a NULL key
    source = spark.createDataFrame(
        [("1", "1", None), ("3", "3", 5), ("3", "3", 6), (None, "1", 4)], "user_id string, anime_id string, rating int"
    )
    stamp = F.lit(dt.datetime(2024, 12, 2)).cast("timestamp_ntz")
    got = sorted(merge_once(target, source, KEYS, ["rating"], stamp).collect(), key=lambda r: (str(r[0]), r[1], str(r[2])))
    assert [tuple(r) for r in got] == [
        ("1", "1", None, dt.datetime(2024, 12, 2)),
        ("1", "1", None, dt.datetime(2024, 12, 2)),
        ("2", "1", 8, None),
        ("3", "3", 5, dt.datetime(2024, 12, 2)),
        ("3", "3", 6, dt.datetime(2024, 12, 2)),
        (None, "1", 4, dt.datetime(2024, 12, 2)),
    ]


def test_merge_once_rejects_a_doubly_matched_key(spark):
    target = spark.createDataFrame([("1", "1", 7, None)], "user_id string, anime_id string, rating int, last_updated timestamp_ntz")
    source = spark.createDataFrame([("1", "1", 8), ("1", "1", 9)], "user_id string, anime_id string, rating int")
    with pytest.raises(MergeConflictError):
        merge_once(target, source, KEYS, ["rating"], F.lit(None)).collect()
