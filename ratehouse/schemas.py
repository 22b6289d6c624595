"""Typed schemas of the warehouse tables, in creation order.

Staging keeps feed fields as text (ids are compared as text), plus the
``last_updated`` load stamp. The star schema is typed; ``fact_id`` is 64-bit
because every daily load appends a full snapshot. ``dim_catalog`` is
filled by its own job, and ``dim_rating`` is declared for completeness and never loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


TABLES: dict[str, T.StructType] = {
    "stg_rating": _schema(("user_id", S), ("anime_id", S), ("rating", I), ("last_updated", TS)),
    "stg_catalog": _schema(
        ("anime_id", S), ("name", S), ("genre", S), ("type", S), ("episodes", S), ("rating", S), ("members", S),
        ("last_updated", TS),
    ),
    "dim_user": _schema(("user_id", I), ("age", I), ("gender", S), ("subscription_type", S)),
    "dim_date": _schema(("date_id", I), ("date", T.DateType()), ("year", I), ("month", I), ("day", I), ("quarter", I)),
    "dim_genre": _schema(("genre_id", I), ("genre_name", S)),
    "dim_director": _schema(("director_id", I), ("director_name", S)),
    "dim_movie": _schema(("movie_id", I), ("title", S), ("release_year", I)),
    "fact_movie": _schema(
        ("fact_id", L), ("user_id", I), ("movie_id", I), ("date_id", I), ("genre_id", I), ("director_id", I),
        ("rating", I), ("view_count", I), ("duration", I), ("last_updated", TS),
    ),
    "view_count": _schema(("movie_id", I), ("view_count", I)),
    "dim_catalog": _schema(
        ("anime_id", I), ("name", S), ("genre", S), ("type", S), ("episodes", I), ("rating", T.DecimalType(3, 2)),
        ("members", I),
    ),
    "dim_rating": _schema(("rating_id", I), ("user_id", I), ("anime_id", I), ("rating", I)),
}

# Quarantine of rejected feed lines, written by the loads (not part of the star).
QUARANTINE_RATINGS = _schema(
    ("file_name", S), ("line_no", L), ("user_id", S), ("anime_id", S), ("rating", S), ("reason", S)
)
QUARANTINE_LINES = _schema(("file_name", S), ("line_no", L), ("text", S), ("reason", S))
QUARANTINE_TITLES = _schema(
    ("file_name", S), ("line_no", L), ("anime_id", S), ("name", S), ("genre", S), ("type", S), ("episodes", S), ("rating", S),
    ("members", S), ("reason", S),
)
EXTRA_TABLES: dict[str, T.StructType] = {
    "quarantine_titles": QUARANTINE_TITLES,
    "quarantine_ratings": QUARANTINE_RATINGS,
    "quarantine_lines": QUARANTINE_LINES,
}
