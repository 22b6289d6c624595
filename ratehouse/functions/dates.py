"""Calendar expressions: day series, integer day keys and date parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def date_key(c: Column) -> Column:
    """Date to its yyyymmdd integer key."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def quarter_of_month(month: Column) -> Column:
    """Calendar quarter 1..4 by inclusive month ranges."""
    return (
        F.when(month.between(1, 3), 1)
        .when(month.between(4, 6), 2)
        .when(month.between(7, 9), 3)
        .when(month.between(10, 12), 4)
        .cast("int")
    )


def calendar_rows(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar columns to a DataFrame holding one date per row."""
    d = F.col(date_col)
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        quarter_of_month(F.month(d)).alias("quarter"),
    )


def date_series(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included; empty when end < start.

    The days are generated from a distributed range of day offsets, so the
    series never sits in one task or one array.
    """
    n_days = (end - start).days + 1
    if n_days <= 0:
        return spark.createDataFrame([], "date date")
    return spark.range(0, n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
