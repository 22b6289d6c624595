"""Recommended titles and taste segments against plain Python; all rows are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from ratehouse.plans.segments import segment_raters, taste_profiles

RATING, TITLE = "user_id string, anime_id string, rating int", "anime_id string, genre string"


def test_profiles_are_shares_of_genres(spark):
    ratings = [("1", "1", 5), ("1", "1", None), ("1", "2", 1), ("2", "3", 1), ("3", "9", 1)]
    titles = [("1", "Drama, Crime"), ("2", "drama"), ("2", "Drama"), ("3", None)]
    profiles, genres = taste_profiles(spark.createDataFrame(ratings, RATING), spark.createDataFrame(titles, TITLE))
    assert genres == ["crime", "drama"]
    assert [tuple(r) for r in profiles.collect()] == [("1", [1 / 3, 2 / 3])]


def _segments(spark, profiles, k):
    rows = [(str(i), p) for i, p in enumerate(profiles)]
    raters, segments = segment_raters(spark.createDataFrame(rows, "user_id string, profile array<double>"), k)
    return {int(r["user_id"]): (r["segment"], r["distance"]) for r in raters.collect()}, segments.orderBy("segment").collect()


@pytest.mark.parametrize("k", [2, 8])
def test_segments_hold_the_raters_nearest_to_their_mean(spark, k):
    rnd = random.Random(k)
    profiles = []
    for _ in range(300):
        taste = [rnd.random() ** 6 for _ in range(4)]
        profiles.append([round(x / sum(taste), 2) for x in taste])
    profiles += [[1.0, 0.0, 0.0, 0.0]] * 200
    raters, segments = _segments(spark, profiles, k)
    members = defaultdict(list)
    for i, (segment, _) in raters.items():
        members[segment].append(profiles[i])
    assert sorted(members) == list(range(1, k + 1)) and len(raters) == 500
    sizes = [len(members[s]) for s in sorted(members)]
    assert sizes == sorted(sizes, reverse=True) == [s["n_raters"] for s in segments]
    means = {s: [sum(x) / len(m) for x in zip(*m)] for s, m in members.items()}
    assert all(s["centre"] == pytest.approx(means[s["segment"]]) for s in segments)
    assert all(d == pytest.approx(math.dist(profiles[i], means[s]), abs=1e-7) for i, (s, d) in raters.items())
    nearer = sum(min(math.dist(profiles[i], m) for m in means.values()) < d - 1e-7 for i, (_, d) in raters.items())
    assert nearer <= 5


def test_few_profiles_get_a_segment_each(spark):
    raters, segments = _segments(spark, [[0.5, 0.5]] + [[1.0, 0.0]] * 2, 8)
    assert raters == {0: (2, 0.0), 1: (1, 0.0), 2: (1, 0.0)}
    assert [s["n_raters"] for s in segments] == [2, 1]
    assert _segments(spark, [], 8) == ({}, [])
