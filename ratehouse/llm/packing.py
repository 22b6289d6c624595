"""Packing documents into fixed-length training sequences with a grouping genetic algorithm.

How pieces combine depends only on how many there are of each length, so the search
works on counts by length: at most one count for each length up to the sequence
length, however large the corpus. A solution is a list of groups, each a filling
(lengths and how often each occurs in a sequence) and the number of sequences filled
that way. Islands evolve their own populations as Spark tasks and pass their best
solution on between rounds. The pieces then take their places by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratehouse.llm.storage import written
from ratehouse.llm.word_tokens import groups_of, word_tokenizer

Filling = tuple[tuple[int, int], ...]
Groups = list[tuple[Filling, int]]

ISLANDS, ROUNDS, GENERATIONS, POPULATION = 4, 3, 6, 6
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, nth long"


def cut_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text; null text: empty) with ``end_id``, cut only where longer than ``capacity``.

    ``task`` and ``nth`` say which task made a piece and how many of equal length it had made before.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, made = word_tokenizer(shipped.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in groups_of(texts):
                rows = []
                for key, ids in zip(keys[a:b], tokenizer.encode([t or "" for t in texts[a:b]])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        length = len(part) // 4
                        rows.append((key, piece, at // 4, length, part, task, made[length]))
                        made[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], names=PIECE_NAMES
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]


def best_fit(groups: Groups, counts: dict[int, int], capacity: int, rng: random.Random | None = None) -> Groups:
    """Add pieces, given as counts by length, to sequences with the smallest gap that holds them, longest first.

    With ``rng`` the order is slightly disturbed, for variety. Sequences that are
    filled alike move together, so the work depends on the number of lengths only.
    """
    done: dict[Filling, int] = {}
    gaps: dict[int, dict[Filling, int]] = {}
    open_gaps = 0

    def put(filling: Filling, n: int) -> int:
        gap = capacity - sum(a * k for a, k in filling)
        where = gaps.setdefault(gap, {}) if gap else done
        where[filling] = where.get(filling, 0) + n
        return open_gaps | (1 << gap if gap else 0)

    for filling, n in groups:
        open_gaps = put(filling, n)
    for length in sorted(counts, key=lambda a: -a * (rng.uniform(0.9, 1.1) if rng else 1)):
        left = counts[length]
        while left:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                filling, n = gaps[gap].popitem()
                times = min(gap // length, left)
                moved = min(n, left // times)
                if n > moved:
                    gaps[gap][filling] = n - moved
                elif not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                filling, times = (), min(capacity // length, left)
                moved = left // times
            open_gaps = put(_with(filling, length, times), moved)
            left -= moved * times
    return [*done.items(), *((f, n) for same in gaps.values() for f, n in same.items())]


def _with(filling: Filling, length: int, times: int) -> Filling:
    held = dict(filling)
    held[length] = held.get(length, 0) + times
    return tuple(sorted(held.items(), reverse=True))


def crossover(one: Groups, other: Groups, counts: dict[int, int], capacity: int, rng: random.Random) -> Groups:
    """Inject well-filled sequences of ``other`` into ``one``; what then would occur twice is taken out and refitted."""
    left = dict(counts)
    child: Groups = []

    def take(filling: Filling, n: int) -> None:
        n = min([n, *(left.get(a, 0) // k for a, k in filling)])
        if n:
            child.append((filling, n))
            for a, k in filling:
                left[a] -= n * k

    full = [(f, n) for f, n in other if sum(a * k for a, k in f) == capacity]
    for filling, n in rng.sample(full, rng.randint(0, len(full))):
        take(filling, n)
    for filling, n in sorted(one, key=lambda g: -sum(a * k for a, k in g[0])):
        if sum(a * k for a, k in filling) >= capacity * rng.uniform(0.9, 1):
            take(filling, n)
    return best_fit(child, {a: n for a, n in left.items() if n}, capacity, rng)


def cost(groups: Groups, capacity: int) -> tuple[int, float]:
    """Number of sequences, then how evenly they are filled: of equal numbers, the one with fuller sequences is better."""
    return sum(n for _, n in groups), -sum(n * (sum(a * k for a, k in f) / capacity) ** 2 for f, n in groups)


def evolve(start: list[Groups], counts: dict[int, int], capacity: int, seed: int) -> Groups:
    """The best solution of one island after its generations, or the first that cannot be improved."""
    rng = random.Random(seed)
    least = -(-sum(a * n for a, n in counts.items()) // capacity)
    rank = lambda g: cost(g, capacity)
    people = [*start, *(best_fit([], counts, capacity, rng) for _ in range(POPULATION - len(start)))]
    for _ in range(GENERATIONS):
        people.sort(key=rank)
        if rank(people[0])[0] <= least:
            break
        children = [crossover(*rng.sample(people, 2), counts, capacity, rng) for _ in people]
        people = sorted(people + children, key=rank)[:POPULATION]
    return min(people, key=rank)


def plan_sequences(spark: SparkSession, counts: dict[int, int], capacity: int) -> Groups:
    """The fewest sequences found for pieces given as counts by length."""
    if not counts:
        return []
    least = -(-sum(a * n for a, n in counts.items()) // capacity)
    elites = [best_fit([], counts, capacity)] * ISLANDS
    for round_ in range(ROUNDS):
        best = min(elites, key=lambda g: cost(g, capacity))
        if cost(best, capacity)[0] <= least:
            break
        visitors = elites[-1:] + elites[:-1]

        def island(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in batch["id"]:
                    found = evolve([elites[i], visitors[i]], counts, capacity, round_ * ISLANDS + i)
                    yield pd.DataFrame({"id": [i], "groups": [json.dumps(found)]})

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInPandas(island, "id long, groups string").collect()
        elites = [
            [(tuple(map(tuple, filling)), n) for filling, n in json.loads(row["groups"])]
            for row in sorted(rows, key=lambda r: r["id"])
        ]
    return min(elites, key=lambda g: cost(g, capacity))


def _places(groups: Groups) -> dict[int, np.ndarray]:
    """By length, rows (first rank, times in a sequence, first sequence, offset) of the groups that use it."""
    used: dict[int, int] = {}
    rows: dict[int, list] = {}
    sequence = 0
    for filling, n in groups:
        offset = 0
        for length, times in filling:
            rows.setdefault(length, []).append((used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * times
        sequence += n
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to written ``pieces``; the columns task and nth are used up."""
    spark = pieces.sparkSession
    made = written(pieces.groupBy("task", "length").count(), "piece-counts")
    totals = made.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most `capacity` rows
    places = spark.sparkContext.broadcast(_places(plan_sequences(spark, {r["length"]: r["n"] for r in totals}, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        order = np.argsort(length, kind="stable")
        borders = np.flatnonzero(np.diff(length[order])) + 1
        for same in np.split(order, borders) if len(order) else []:
            table = places.value[int(length[same[0]])]
            row = table[np.searchsorted(table[:, 0], rank[same], "right") - 1]
            at = rank[same] - row[:, 0]
            out[same, 0] = row[:, 2] + at // row[:, 1]
            out[same, 1] = row[:, 3] + at % row[:, 1] * length[same[0]]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select(
        *(c for c in pieces.columns if c not in ("task", "nth")), "place.sequence_id", "place.offset"
    )
