"""The typed title table: staged titles that fit its columns, and the reasons of those that don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.ids import id_as_int
from ratehouse.plans.feed_reports import title_bounds
from ratehouse.schemas import TABLES


def typed_catalog(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) of staged ``titles``.

    A row is rejected for the first column whose value is out of bounds. Unknown episodes
    and an empty rating become NULL. Rows of an id that are equal once typed count once;
    if an id still has different rows, all of them are rejected as ``conflicting rows``.
    """
    out_of_bounds = [("anime_id", id_as_int(F.col("anime_id")).isNull()), *title_bounds()]
    reason = F.coalesce(*(F.when(bad, name) for name, bad in out_of_bounds))
    typed = {
        "anime_id": id_as_int(F.col("anime_id")),
        "episodes": F.when(F.col("episodes") != "Unknown", F.col("episodes")),
        "rating": F.when(F.col("rating") != "", F.col("rating")),
    }
    fields = TABLES["dim_catalog"].fields
    row = F.struct(*(typed.get(f.name, F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in fields))
    judged = titles.select(*titles.columns, reason.alias("reason"), row.alias("row"))
    by_id = judged.where("reason is null").groupBy("anime_id").agg(F.min("row").alias("row"), F.max("row").alias("other"))
    same = F.col("row").eqNullSafe(F.col("other"))
    conflicts = judged.where("reason is null").join(by_id.where(~same).select("anime_id"), "anime_id", "left_semi")
    rejected = judged.where("reason is not null").unionByName(conflicts.withColumn("reason", F.lit("conflicting rows")))
    return by_id.where(same).select("row.*"), rejected.select(*titles.columns, "reason")
