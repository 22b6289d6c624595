"""Segments of raters with similar taste: k-means over the genres that they watch."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.plans.audience import single_genres
from ratehouse.session import ensure_checkpoint_dir

#: Segments are settled once at most this share of raters is nearer to another segment's centre.
UNSETTLED = 0.001


def taste_profiles(ratings: DataFrame, titles: DataFrame) -> tuple[DataFrame, list[str]]:
    """(user_id, profile) and the genres that the profile's places stand for.

    A profile gives each genre's share among the genres of the distinct titles that a rater
    rated. Raters without any genre have none. The genres are listed on the Spark driver, as
    k-means keeps a number for each of them in every centre.
    """
    of_title = single_genres(titles)
    genres = sorted(r["genre"] for r in of_title.select("genre").distinct().collect())
    place = F.array_position(F.array(*(F.lit(g) for g in genres)).cast("array<string>"), F.col("genre"))
    watched = ratings.select("user_id", "anime_id").distinct().join(of_title.withColumn("place", place), "anime_id")
    counted = watched.groupBy("user_id", "place").agg(F.count(F.lit(1)).alias("n"))
    by_rater = counted.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("counts"), F.sum("n").alias("total"))
    places = F.sequence(F.lit(1).cast("bigint"), F.lit(len(genres)).cast("bigint"))
    share = F.transform(places, lambda p: F.coalesce(F.try_element_at("counts", p), F.lit(0)) / F.col("total"))
    return by_rater.select("user_id", share.alias("profile")), genres


def segment_raters(profiles: DataFrame, k: int = 8, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Raters (user_id, segment, distance) and segments (segment, n_raters, centre), numbered by falling size.

    A centre is the mean profile of its members, and no segment is empty. With at most ``k``
    distinct profiles each gets its own segment. Raters with equal profiles are clustered as one
    weighted point.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    points = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    few = [r["profile"] for r in points.select("profile").limit(k + 1).collect()]
    if not few:
        return (
            profiles.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")),
            points.select(F.lit(0).alias("segment"), F.col("n").alias("n_raters"), F.col("profile").alias("centre")),
        )
    if len(few) <= k:
        centres = few
    else:
        vectors = points.select(array_to_vector("profile").alias("features"), "n")
        centres = [c.tolist() for c in KMeans(k=k, weightCol="n", seed=seed, maxIter=50).fit(vectors).clusterCenters()]
        centres += [None] * (k - len(centres))
    centres, means, sizes = _settled(points, centres)
    order = sorted(range(len(means)), key=lambda s: (-sizes[s], means[s]))
    number = F.array(*(F.lit(order.index(s) + 1) for s in range(len(means))))
    segment = F.get(number, _nearest(centres))
    found = profiles.withColumn("segment", segment)
    mean = F.get(_matrix([means[s] for s in order]), F.col("segment") - 1)
    raters = found.select("user_id", "segment", F.sqrt(_squared(F.col("profile"), mean)).alias("distance"))
    rows = [(i + 1, sizes[s], means[s]) for i, s in enumerate(order)]
    return raters, profiles.sparkSession.createDataFrame(rows, "segment int, n_raters long, centre array<double>")


def _matrix(centres: list[list[float]]) -> Column:
    return F.array(*(F.lit(c) for c in centres))


def _squared(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


def _nearest(centres: list[list[float]]) -> Column:
    """Place (from 0) of the centre nearest to ``profile``; the first of equally near ones."""
    distances = F.transform(_matrix(centres), lambda c: _squared(F.col("profile"), c))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _settled(points: DataFrame, centres: list[list[float] | None]) -> tuple[list, list, list]:
    """Centres that assign the points, with the mean and size of what each is assigned.

    Repeats the two steps of k-means until hardly any point is nearer to another mean. A centre
    without points moves to one of the points farthest from their own centres. Both lower the
    sum of squared distances, so this ends.
    """
    while True:
        held = [c for c in centres if c is not None]
        assigned = points.withColumn("segment", _nearest(held))
        # One row for each segment and genre.
        sums = assigned.select("segment", "n", F.posexplode("profile").alias("place", "share")).groupBy("segment", "place")
        rows = sums.agg((F.sum(F.col("share") * F.col("n")) / F.sum("n")).alias("mean"), F.sum("n").alias("n")).orderBy("place").collect()
        means, sizes = {}, {}
        for r in rows:
            means.setdefault(r["segment"], []).append(r["mean"])
            sizes[r["segment"]] = r["n"]
        missing = len(centres) - len(means)
        if missing:
            far = assigned.orderBy(_squared(F.col("profile"), F.get(_matrix(held), F.col("segment"))).desc(), "profile").limit(missing)
            centres = [*means.values(), *(r["profile"] for r in far.collect())]
            continue
        means = [means[s] for s in range(len(held))]
        moving = F.sum(F.when(_nearest(means) != F.col("segment"), F.col("n")).otherwise(0)) / F.sum("n")
        if assigned.agg(moving).first()[0] <= UNSETTLED:
            return held, means, [sizes[s] for s in range(len(held))]
        centres = means
