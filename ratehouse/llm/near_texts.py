"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest hashes.
Inverted lists of the sketched values bring similar documents together: of two sets
with similarity 0.75 or more, the sketches share so many values that one is among the
rarest of both, so only lists of rare values count, and passages that many documents
quote bring none together. Documents that such lists connect form a group. Within a
group, the share of common values in the sketch of the union filters pairs, and the
full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.components import connected_components
from ratehouse.llm.pair_blocks import blocks_for, comparable, compare_in_blocks, smallest_linked
from ratehouse.llm.shingles import shingle_sets
from ratehouse.llm.storage import written

SKETCH = 64
#: Of the 64 smallest values of their union, sets of similarity 0.75 share 48 on average, and fewer than 32 in
#: one of 200,000 cases.
LEAST_COMMON = 32
ESTIMATE = 0.5
BROADCAST_DOCS = 1_000_000
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000
COLUMNS_AT_ONCE = 4096


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked, directly or not) for each row of ``docs``.

    Texts are linked if at least 75 of 100 of the shingles in either are in both. Rows
    that share a doc_id count as one document. Texts without words, and rows without
    id, are linked with nothing.
    """
    sets = shingle_sets(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    sketches = written(
        sets.select(
            "doc_id",
            F.size("shingles").cast("bigint").alias("n_shingles"),
            F.xxhash64("shingles").alias("digest"),
            F.xxhash64(F.lit("second"), "shingles").alias("digest2"),
            F.slice("shingles", 1, SKETCH).alias("sketch"),
        ),
        "text-sketches",
    )
    same = ["n_shingles", "digest", "digest2"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "text-classes")
    firsts = usable.join(classes.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"], "left_semi")
    groups = connected_components(_rare_value_links(firsts))
    links = _links_within(docs, written(groups, "text-groups"))
    roots = connected_components(links)
    found = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return sketches.join(found, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _rare_value_links(firsts: DataFrame) -> DataFrame:
    """Links (a, b) from each document to the smallest one in each list of a value that is rare enough in it."""
    values = firsts.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("held_by"), F.min("doc_id").alias("least")).where("held_by > 1")
    rarest = Window.partitionBy("doc_id", "n_shingles").orderBy("held_by", "value")
    everywhere = Window.partitionBy("doc_id", "n_shingles")
    ranked = values.join(shared, "value").select(
        "doc_id",
        "least",
        "n_shingles",
        F.row_number().over(rarest).alias("nth"),
        F.count(F.lit(1)).over(everywhere).alias("n_shared"),
    )
    # Values that no other document holds are the rarest of all and take the first places.
    size = F.least("n_shingles", F.lit(SKETCH))
    looked_at = F.when(
        F.col("n_shingles") < 0.75 * SKETCH, F.col("n_shingles") - F.ceil(F.col("n_shingles") * 0.75) + 1
    ).otherwise(size - LEAST_COMMON + 1)
    return ranked.where(F.col("nth") + size - F.col("n_shared") <= looked_at).select(
        F.col("doc_id").alias("a"), F.col("least").alias("b")
    )


def _links_within(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly what the full sets of each group's documents link."""
    of_doc = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    if groups.count() <= BROADCAST_DOCS:
        of_doc = F.broadcast(of_doc)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(of_doc, "doc_id")
    sized = written(shingle_sets(texts, "group").withColumnRenamed("doc_id", "id"), "text-sets")
    blocks = sized.groupBy("group").agg(
        F.greatest(
            blocks_for(F.count(F.lit(1)), BLOCK_DOCS), blocks_for(F.sum(F.size("shingles")), BLOCK_SHINGLES)
        ).alias("blocks")
    )
    return compare_in_blocks(sized.join(blocks, "group"), _compare_sets, "a long, b long")


def _compare_sets(unit: pa.Table) -> pa.RecordBatch | None:
    ids = unit.column("id").to_numpy()
    sets = [np.asarray(s.values) for s in unit.column("shingles").combine_chunks()]
    pairs = comparable(unit.column("block").to_numpy())
    pairs &= _estimated([s[:SKETCH] for s in sets])
    rows = np.flatnonzero(pairs.any(0))
    if not len(rows):
        return None
    sizes = np.array([len(sets[r]) for r in rows])
    common = _common([sets[r] for r in rows])
    linked = pairs[np.ix_(rows, rows)] & (100 * common >= 75 * (sizes[:, None] + sizes[None, :] - common))
    roots = smallest_linked(ids[rows], linked)
    moved = roots != ids[rows]
    return pa.RecordBatch.from_arrays([pa.array(ids[rows][moved]), pa.array(roots[moved])], names=["a", "b"])


def _estimated(sketches: list[np.ndarray]) -> np.ndarray:
    """Pairs whose similarity may reach the threshold, by the values up to the smaller end of both sketches."""
    ends = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in sketches])
    upto = np.stack([np.searchsorted(s, ends, "right") for s in sketches])
    common = _common(sketches)
    return common >= ESTIMATE * (upto + upto.T - common)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[place] > 1
    column = (np.cumsum(count > 1) - 1)[place[shared]]
    row = row[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return common.astype(np.int64)
