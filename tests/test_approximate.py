"""Approximate jobs against exact answers computed with plain aggregates at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratehouse import queries as Q


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def lines(spark, tables):
    return Q.normalise_rating_feed(spark, tables).cache()


def test_distinct_raters_within_bounds(spark, tables, lines):
    exact = {r[0]: r[1] for r in lines.groupBy("anime_id").agg(F.count_distinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in Q.approx_distinct_raters_by_title(spark, tables).collect()}
    assert set(approx) == set(exact)
    good = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * n)
    assert good >= 0.95 * len(exact)
    assert all(abs(approx[k] - n) <= 5 for k, n in exact.items() if n < 100)


def test_median_rank_within_one_percent(spark, tables, lines):
    medians = {r[0]: r[1] for r in Q.approx_rating_median_by_title(spark, tables).collect()}
    scores = {}
    for r in lines.where("rating IS NOT NULL").select("anime_id", "rating").collect():
        scores.setdefault(r[0], []).append(r[1])
    assert set(medians) == set(scores)
    for k, vals in scores.items():
        n, v = len(vals), medians[k]
        below, upto = sum(1 for x in vals if x < v), sum(1 for x in vals if x <= v)
        assert below - 0.01 * n <= n / 2 <= upto + 0.01 * n, k


def test_heavy_hitters(spark, tables, lines):
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("anime_id").count().collect()}
    got = {r[0]: r[1] for r in Q.approx_top_titles_by_lines(spark, tables).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * total for k in got)


def test_sample_shares_and_repeatability(spark, tables, lines):
    sample = Q.sample_ratings_by_title(spark, tables)
    sizes = {r[0]: r[1] for r in lines.groupBy("anime_id").count().collect()}
    taken = {r[0]: r[1] for r in sample.groupBy("anime_id").count().collect()}
    for k, n in sizes.items():
        if n >= 10000:
            assert abs(taken.get(k, 0) / n - 0.01) <= 0.001, k
    again = Q.sample_ratings_by_title(spark, tables)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert sample.join(lines, ["file_name", "line_no"], "left_anti").count() == 0
