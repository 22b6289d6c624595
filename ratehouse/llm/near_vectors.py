"""Exact near-duplicate vectors by a metric range join.

On the unit sphere a cosine threshold is a distance. Pivots drawn from the vectors of
a label partition them: a vector's home is the cell of its nearest pivot. It is also
copied to each cell of a lower number that can hold a vector within the distance, which
the triangle inequality decides. Cells are then joined independently: vectors at home
there with each other and with the copies, never copies with copies. So each pair is
compared once, in the lower of its two home cells.

Where vectors have no clusters, most of them are near the border of many cells, and more
pivots mean more copies. So each label gets the number of pivots that deals out the fewest
rows, by a trial on drawn vectors; without any, blocks of all its vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.components import connected_components
from ratehouse.llm.pair_blocks import compare_in_blocks
from ratehouse.llm.storage import written

CELL_VECTORS = 512
#: A cell is dealt into a few blocks so that tasks share it, and into more once these hold so many vectors.
SMALL_BLOCK, FEW_BLOCKS, LARGE_BLOCK = 1024, 8, 8192
#: Vectors compared with a block at once, and vectors on which numbers of pivots are tried.
STEP_VECTORS, TRIAL_VECTORS = 512, 256
#: At most so many pivots in all, which bounds what each task holds.
MAX_PIVOTS = 8192


def near_vector_links(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links and component_id for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label (not null) are linked if their cosine in double precision is
    at least ``least_cosine``. Null, empty and zero vectors, and those with null or
    non-finite components, are linked with nothing, as are rows without id. Vectors of
    different lengths are never compared. Rows that share a vec_id count apart in
    n_links and together in components.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label")
    usable = F.coalesce(
        F.expr(
            """vec_id is not null and label is not null and exists(embedding, x -> x <> 0)
               and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"""
        ),
        F.lit(False),
    )
    content = F.when(usable, F.struct("label", "embedding"))
    keyed = rows.select("*", F.xxhash64(content).alias("h1"), F.xxhash64(F.lit("second"), content).alias("h2"), usable.alias("usable"))
    same = ["h1", "h2"]
    copies = keyed.where("usable").groupBy(*same).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"),
        F.any_value(F.concat_ws("|", F.col("label").cast("string"), F.size("embedding"))).alias("label"),
    )
    copies = written(copies, "distinct-vectors")
    links = written(_links(copies, least_cosine), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(*same).agg(F.sum("links").alias("links"))
    found = (
        copies.join(counts, same, "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("found_links"), F.coalesce("component", "id").alias("found_id"))
    )
    return keyed.join(found.withColumn("usable", F.lit(True)), [*same, "usable"], "left").select(
        "vec_id",
        F.coalesce("found_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("found_id", "vec_id").alias("component_id"),
    )


def _pivots(copies: DataFrame, reach: float) -> dict[str, np.ndarray]:
    """Unit vectors drawn by hash, by label: at most about one for each ``CELL_VECTORS``."""
    share = min(1 / CELL_VECTORS, MAX_PIVOTS / 2 / max(1, copies.count()))
    drawn = copies.where(F.pmod("h2", F.lit(1 << 40)) < int(share * (1 << 40))).select("label", "embedding")
    by_label: dict[str, list] = {}
    for row in drawn.orderBy("label", "embedding").limit(MAX_PIVOTS).collect():
        by_label.setdefault(row["label"], []).append(row["embedding"])
    return {label: _fewest_rows(_unit(np.array(v, np.float64)), len(v) / share, reach) for label, v in by_label.items()}


def _fewest_rows(drawn: np.ndarray, vectors: float, reach: float) -> np.ndarray:
    """As many of the ``drawn`` vectors as pivots as deal out the fewest rows for about so many ``vectors``."""
    drawn = drawn[np.random.default_rng(0).permutation(len(drawn))]
    # Tried on other vectors than the pivots, which are never near a border.
    trial, drawn = np.split(drawn, [min(TRIAL_VECTORS, len(drawn) // 2)])
    best, fewest, n = drawn[:1], _blocks(np.array([vectors]))[0], 2
    while n <= len(drawn) and len(trial):
        held = np.bincount(_cells(trial, drawn[:n], reach)[1], minlength=n) / len(trial)
        rows = held @ _blocks(held * vectors)
        if rows <= fewest:
            best, fewest = drawn[:n], rows
        n *= 2
    return best


def _blocks(vectors: np.ndarray) -> np.ndarray:
    """Number of blocks for cells of so many vectors."""
    return np.maximum(np.ceil(vectors / LARGE_BLOCK), np.clip(np.ceil(vectors / SMALL_BLOCK), 1, FEW_BLOCKS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column) -> np.ndarray:
    """A list column of equal lengths as unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def _links(copies: DataFrame, least_cosine: float) -> DataFrame:
    """For each vector and unit of work with links: h1, h2, id, the number of links, the smallest id reached."""
    reach = np.sqrt(2 - 2 * least_cosine) + 1e-9
    pivots = copies.sparkSession.sparkContext.broadcast(_pivots(copies, reach))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            for label in dict.fromkeys(labels):
                mine = batch.take(pa.array(np.flatnonzero(labels == label)))
                row, cell, home = _cells(_matrix(mine.column("embedding")), pivots.value.get(label), reach)
                copied = mine.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copied.columns, pa.array(cell, pa.int32()), pa.array(home, pa.int32())], names=[*names, "cell", "home"]
                )

    names = ["id", "copies", "embedding", "label", "h1", "h2"]
    spread = copies.select(*names).mapInArrow(
        assign, "id long, copies long, embedding array<float>, label string, h1 long, h2 long, cell int, home int"
    )
    spread = written(spread.withColumn("group", F.xxhash64("label", "cell")), "vector-cells")
    size = F.count(F.lit(1))
    few = F.least(F.ceil(size / SMALL_BLOCK), F.lit(FEW_BLOCKS))
    blocks = spread.groupBy("group").agg(F.greatest(F.ceil(size / LARGE_BLOCK), few).cast("bigint").alias("blocks"))

    def compare(unit: pa.Table) -> pa.RecordBatch | None:
        unit = unit.sort_by("id")
        at_home = unit.column("home").to_numpy() == unit.column("cell").to_numpy()
        within = unit.column("first")[0] == unit.column("second")[0]
        block = unit.column("block").to_numpy()
        links, root = _links_and_roots(
            _matrix(unit.column("embedding")), at_home, unit.column("copies").to_numpy(), None if within else block, least_cosine
        )
        rows = np.flatnonzero(links)
        if not len(rows):
            return None
        ids = unit.column("id").to_numpy()
        columns = [*(unit.column(c).to_numpy()[rows] for c in ("h1", "h2", "id")), links[rows], ids[root[rows]]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["h1", "h2", "id", "links", "root"])

    return compare_in_blocks(spread.join(blocks, "group"), compare, "h1 long, h2 long, id long, links long, root long")


def _links_and_roots(
    vectors: np.ndarray, at_home: np.ndarray, copies: np.ndarray, block: np.ndarray | None, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, how many others it is linked with, copies included, and the first one that its links reach.

    Each pair is compared once, some rows at a time: all pairs, or those of blocks 0 and 1
    if ``block`` is given. Of a pair at least one vector has to be at home.
    """
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    left, right = (root.copy(), root.copy()) if block is None else (np.flatnonzero(block == 0), np.flatnonzero(block == 1))
    others = vectors[right]
    for start in range(0, len(left), STEP_VECTORS):
        rows = left[start : start + STEP_VECTORS]
        after = start if block is None else 0
        columns = right[after:]
        linked = vectors[rows] @ others[after:].T >= least_cosine
        linked &= at_home[rows][:, None] | at_home[columns]
        if block is None:
            linked &= rows[:, None] < columns
        found = np.flatnonzero(linked.any(1))
        if not len(found):
            continue
        rows, linked = rows[found], linked[found]
        links[rows] += linked @ copies[columns]
        links[columns] += copies[rows] @ linked
        for row, near in zip(rows, linked):
            met = np.append(root[columns[near]], root[row])
            if met.min() != met.max():
                root[np.isin(root, met)] = met.min()
    return links, root


def _cells(vectors: np.ndarray, pivots: np.ndarray | None, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (vector, cell, home cell): each vector in its home, and in lower cells where a vector within ``reach`` may be at home.

    Such a vector lies beyond the plane between the two pivots, whose distance is
    (far² - near²) / (2 * distance of the pivots).
    """
    if pivots is None or len(pivots) < 2:
        zero = np.zeros(len(vectors), np.int64)
        return np.arange(len(vectors)), zero, zero
    squared = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home = squared.argmin(1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    near = squared - squared[np.arange(len(vectors)), home][:, None] <= 2 * reach * apart + 1e-9
    row, cell = np.nonzero(near & (np.arange(len(pivots)) <= home[:, None]))
    return row, cell, home[row]
