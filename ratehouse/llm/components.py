"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.storage import frozen


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b), where component is the smallest node reachable.

    Each pass moves links towards smaller nodes, first those of larger neighbours, then
    those of smaller ones, until each node is linked to the smallest of its component
    only. Passes grow with the logarithm of a component's size; a node with very many
    links is joined to one row, which adaptive execution can split.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    stars, before = frozen(stars), None
    while (state := _state(stars)) != before:
        before = state
        stars = frozen(_small_star(_large_star(stars)))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        stars.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    moved = both.where("near > node").join(least, "node")
    return moved.select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
