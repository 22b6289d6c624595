"""Repeatable random attributes.

The warehouse assigns some attributes at random: a user's age, gender and
subscription tier, a title's release year, and a fact's director, genre and
duration. ``rand()`` would change with partitioning and retries, so every draw
is a pure function of ``(seed, tag, key)``:

    u = first 8 hex digits of md5('<seed>|<tag>|<key>') read as an unsigned
        32-bit integer, divided by 2**32

Each branch of a categorical choice draws again with its own tag, so the
thresholds are conditional probabilities, not cumulative ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0

# Subscription tiers: Premium if u(tier1) < 0.33, else Standard if u(tier2) < 0.66, else Free.
TIER_BRANCHES = (("tier1", 0.33, "Premium"), ("tier2", 0.66, "Standard"))
TIER_DEFAULT = "Free"

# Release years, tried in order with a new draw each: (tag, threshold, year); else 2022.
RELEASE_YEAR_BRANCHES = (
    ("year1", 0.14, 2011),
    ("year2", 0.28, 2015),
    ("year3", 0.42, 2017),
    ("year4", 0.57, 2019),
    ("year5", 0.71, 2020),
    ("year6", 0.85, 2021),
)
RELEASE_YEAR_DEFAULT = 2022

AGE_MIN, AGE_MAX = 18, 60
DURATION_MIN, DURATION_MAX = 60, 239
DIRECTOR_COUNT = 15


def uniform(tag: str, key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform value in [0, 1) determined by seed, tag and key."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(tag), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def draw_int(tag: str, key: Column, lo: int, hi: int, seed: int = DEFAULT_SEED) -> Column:
    """Uniform integer in lo..hi, both included."""
    return (F.floor(uniform(tag, key, seed) * (hi - lo + 1)) + lo).cast("int")


def draw_int_upto(tag: str, key: Column, n: Column | int, seed: int = DEFAULT_SEED) -> Column:
    """Uniform integer in 1..n where n may be a column or a Python int."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (F.floor(uniform(tag, key, seed) * n_col) + 1).cast("int")


def draw_category(
    key: Column,
    branches: Sequence[tuple[str, float, object]],
    default: object,
    seed: int = DEFAULT_SEED,
) -> Column:
    """First branch whose own fresh draw falls under its threshold, else the default."""
    expr = None
    for tag, threshold, value in branches:
        cond = uniform(tag, key, seed) < threshold
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def draw_age(user_id: Column, seed: int = DEFAULT_SEED) -> Column:
    return draw_int("age", user_id, AGE_MIN, AGE_MAX, seed)


def draw_gender(user_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Male when the draw is above one half, else Female."""
    return F.when(uniform("gender", user_id, seed) > 0.5, F.lit("Male")).otherwise(F.lit("Female"))


def draw_tier(user_id: Column, seed: int = DEFAULT_SEED) -> Column:
    return draw_category(user_id, TIER_BRANCHES, TIER_DEFAULT, seed)


def draw_release_year(movie_id: Column, seed: int = DEFAULT_SEED) -> Column:
    return draw_category(movie_id, RELEASE_YEAR_BRANCHES, RELEASE_YEAR_DEFAULT, seed).cast("int")


def draw_director(fact_id: Column, n_directors: int = DIRECTOR_COUNT, seed: int = DEFAULT_SEED) -> Column:
    return draw_int_upto("director", fact_id, n_directors, seed)


def draw_duration(fact_id: Column, seed: int = DEFAULT_SEED) -> Column:
    return draw_int("duration", fact_id, DURATION_MIN, DURATION_MAX, seed)


def draw_genre(fact_id: Column, n_genres: Column | int, seed: int = DEFAULT_SEED) -> Column:
    return draw_int_upto("genre", fact_id, n_genres, seed)
