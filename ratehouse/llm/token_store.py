"""Token ids of a corpus as a compact binary store, in ascending document order.

The store is a Parquet table of segments. A segment holds the ids of some whole
documents as Simple-8b words with the word index of each block of ids
(:mod:`ratehouse.llm.simple8b`), so a reader can decode one document without the
rest. Spark's commit protocol publishes a segment once, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm import simple8b
from ratehouse.llm.storage import written
from ratehouse.llm.word_tokens import groups_of, word_tokenizer

SEGMENT_IDS = 262_144
BROADCAST_SHARDS = 100_000
SEGMENT_SCHEMA = (
    "shard int, first long, doc_ids array<bigint>, n_tokens array<bigint>, blocks array<int>, words binary"
)


def token_segments(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to segments, ordered by doc_id within and across shards.

    A null text counts as empty; every document ends with ``end_id``. Null ids come
    first, and rows that share an id follow each other in the order of their texts.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shipped.value)
        shard, first, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in groups_of(texts):
                for key, encoded in zip(keys[a:b], tokenizer.encode(texts[a:b])):
                    doc_ids.append(key)
                    ids.append(encoded + end)
                    size += len(ids[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield _segment(shard, first, doc_ids, ids)
                        first, doc_ids, ids, size = first + size, [], [], 0
        if doc_ids:
            yield _segment(shard, first, doc_ids, ids)

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return ordered.mapInArrow(encode, SEGMENT_SCHEMA)


def _segment(shard: int, first: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    words, blocks = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard], pa.int32()),
            pa.array([first], pa.int64()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
            pa.array([blocks], pa.list_(pa.int32())),
            pa.array([words.astype("<u8").tobytes()], pa.binary()),
        ],
        names=["shard", "first", "doc_ids", "n_tokens", "blocks", "words"],
    )


def stored_documents(segments: DataFrame) -> DataFrame:
    """Decode a written store: doc_id, start (ids of all documents before it), n_tokens, ids (binary).

    ``ids`` are little-endian unsigned 32-bit integers. Shard starts are running
    sums over one row per shard.
    """
    shards = segments.groupBy("shard").agg(
        F.min(F.struct(F.col("doc_ids")[0].isNotNull(), F.col("doc_ids")[0], "shard")).alias("order"),
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("ids"),
    )
    before = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")), "shard-starts")
    if starts.count() <= BROADCAST_SHARDS:
        starts = F.broadcast(starts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                raw = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.array(row["blocks"]), int(ends[-1]))
                raw = raw.astype("<u4").tobytes()
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["first"] + row["shard_start"], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.join(starts, "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
