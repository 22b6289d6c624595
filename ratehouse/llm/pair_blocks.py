"""Comparing all members of a group in blocks, so that no task holds more than two blocks of a group.

A group is dealt into blocks by hash, and each pair of blocks becomes a unit of work.
Units return a few rows per member, never their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_in_blocks(members: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``compare`` on each pair of blocks of each group.

    ``members`` has ``group``, ``blocks`` (into how many to deal the group) and ``id``.
    ``compare`` gets them with ``block`` (0 or 1): within block pairs (i, i) all rows
    have 0 and every pair counts; otherwise only pairs of different blocks do.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    )
    units = dealt.select(
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        (F.col("own") > F.col("other")).cast("int").alias("block"),
        *(c for c in members.columns if c != "blocks"),
        F.least("own", "other").alias("first"),
        F.greatest("own", "other").alias("second"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            if len(unit) > 1 and (out := compare(unit)) is not None:
                yield out

    keys = ["unit", "group", "first", "second"]
    return units.repartition("unit").sortWithinPartitions(*keys).mapInArrow(run, schema)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "group", "first", "second")])
        borders = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(borders, borders[1:]):
            if a == b:
                continue
            key = tuple(keys[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def blocks_for(members: Column, size: int) -> Column:
    """Number of blocks that hold about ``size`` members each."""
    return F.greatest(F.ceil(members / size), F.lit(1)).cast("bigint")


def comparable(block: np.ndarray) -> np.ndarray:
    """Which pairs a unit has to compare: all within one block, else those of different blocks; none with itself."""
    pairs = block[:, None] != block[None, :] if block.any() else np.ones((len(block), len(block)), bool)
    np.fill_diagonal(pairs, False)
    return pairs


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member, the smallest id that its links within the unit reach."""
    root = np.full(len(ids), -1)
    for start in np.argsort(ids, kind="stable"):
        if root[start] >= 0:
            continue
        edge = np.zeros(len(ids), bool)
        edge[start] = True
        inside = edge.copy()
        while edge.any():
            edge = linked[edge].any(0) & ~inside
            inside |= edge
        root[inside] = start
    return ids[root]
