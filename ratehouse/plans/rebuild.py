"""The whole star rebuilt from the staged tables as they stand, whatever filled them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.dates import CALENDAR_END, date_key
from ratehouse.functions.draws import DEFAULT_SEED
from ratehouse.functions.ids import id_as_int
from ratehouse.operators.checks import longer_than
from ratehouse.plans import dimensions as dims
from ratehouse.plans.facts import fact_rows, number_facts, rating_title_pairs
from ratehouse.plans.feed_reports import GENRE_MAX, NAME_MAX
from ratehouse.plans.pipelines import check_facts, run_load
from ratehouse.plans.warehouse import Run, Warehouse


def rebuild_star(wh: Warehouse, directors: DataFrame, as_of, seed: int = DEFAULT_SEED) -> Run:
    """Replace every dimension, the viewer counts and all facts by those of the staged tables.

    The facts are one snapshot for the date of ``as_of``, and every rater is a user. Staged
    rows that the star cannot hold go to quarantine_staging with the reason. A title id with
    two names, or a fact key without its dimension row, fails the rebuild, and the old star stays.
    """
    run = wh.start("rebuild_star", None, as_of)
    stamp = F.lit(as_of).cast("timestamp_ntz")

    def steps(r: Run) -> None:
        ratings, titles, rejected = _fitting(wh.read("stg_rating"), wh.read("stg_catalog"))
        wh.write(r, "quarantine_staging", rejected)
        wh.write(r, "dim_movie", dims.build_dim_movie(titles, seed))
        genres, n_genres = dims.build_dim_genre_counted(titles)
        wh.write(r, "dim_genre", genres, max_of=["genre_id"])
        users = ratings.select(id_as_int(F.col("user_id")).alias("user_id")).distinct()
        more = users.where(~F.col("user_id").between(1, dims.SEEDED_USERS))
        wh.write(r, "dim_user", dims.build_dim_user(wh.spark, seed=seed).unionByName(dims.user_rows(more, seed)))
        wh.write(r, "dim_date", dims.build_dim_date(wh.spark, max(CALENDAR_END, as_of.date())), max_of=["date_id"])
        n_directors = wh.write(r, "dim_director", dims.build_dim_director(directors))
        wh.write(r, "view_count", dims.build_view_count(ratings))
        viewers = wh.read_version("view_count", r.run_id)
        numbered = number_facts(rating_title_pairs(ratings, titles, viewers))
        facts = fact_rows(numbered, date_key(F.lit(as_of.date())), n_genres, stamp, n_directors=n_directors, seed=seed)
        wh.write(r, "fact_movie", facts, partition_by=["date_id"], max_of=["fact_id"])
        check_facts(wh, r, wh.read_version("fact_movie", r.run_id), {t: wh.read_version(t, r.run_id) for t in r.tables})
        # The new star starts the warehouse afresh; the staged tables stay as they are.
        r.tables |= {t: wh.version(t) for t in ("stg_rating", "stg_catalog")}

    return run_load(wh, run, "Star Rebuild", steps)


def _fitting(ratings: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged ratings and titles that the star can hold, and the others as JSON with the reason."""
    outside = {c: F.when(id_as_int(F.col(c)).isNull(), f"{c} out of range") for c in ("user_id", "anime_id")}
    why_rating = F.coalesce(outside["user_id"], outside["anime_id"])
    long_text = (F.when(longer_than(F.col(c), n), f"{c} too long") for c, n in (("name", NAME_MAX), ("genre", GENRE_MAX)))
    why_title = F.coalesce(outside["anime_id"], *long_text)
    rejected = [
        rows.select(F.lit(table).alias("table"), F.to_json(F.struct(*rows.columns)).alias("row"), why.alias("reason")).where("reason is not null")
        for table, rows, why in (("stg_rating", ratings, why_rating), ("stg_catalog", titles, why_title))
    ]
    return ratings.where(why_rating.isNull()), titles.where(why_title.isNull()), rejected[0].unionByName(rejected[1])
