"""Sharding by a k-d tree: shards of nearly equal bytes, each holding documents that are alike.

Starting from all rows, each node is split at the weighted median of its widest metadata
dimension until its bytes fit the target. A median is found by histograms: one aggregate
gives the bytes of some thousand key ranges for all nodes of a level, and the range that
holds the median is looked at again until one key is left. Only the tree, a row for each
shard, comes to the driver.

Keys end with bits of the text's and the id's hash. So a value that many rows share can
be split anywhere, and equal texts stay together unless a median falls among them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehouse.llm.storage import written

#: Bits of a dimension's value, and of the hashes below it, in a key.
VALUE_BITS, TIE_BITS = 30, 32
RANGES = 4096
#: A shard is written by so many tasks at least, and by more once their documents exceed so many bytes.
TASKS_PER_SHARD, TASK_BYTES = 4, 256_000_000
BROADCAST_ROWS = 100_000


def _numbers(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """A small table of numbers, written into the plan; ``schema`` names columns and types."""
    columns = [c.split() for c in schema.split(", ")]
    values = ", ".join("(" + ", ".join(f"cast({v!r} as {kind})" for v, (_, kind) in zip(row, columns)) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(name for name, _ in columns)})")


@dataclass
class Split:
    """Rows of ``node`` whose key of dimension ``dim`` is above ``cut`` go to node 2n + 1, the others to 2n."""

    node: int
    dim: int
    cut: int


@dataclass
class Tree:
    """Splits by level, the shard number of each leaf, and the bytes of all rows."""

    levels: list[list[Split]]
    leaves: dict[int, int]
    size: int


def leading_letters(text: Column) -> Column:
    """A dimension from a string: its first bytes as a number, in string order; null comes first."""
    start = F.substring(F.coalesce(text, F.lit("")).cast("binary"), 1, 4)
    number = F.conv(F.rpad(F.hex(start), 8, "0"), 16, 10).cast("bigint")
    return F.shiftright(number, 32 - VALUE_BITS)


def row_keys(dimensions: list[Column]) -> Column:
    """The row's key in each dimension, from whole numbers of at most 30 bits; null, and values out of range, go to the nearest end."""
    tie = F.expr("((xxhash64(text) & 65535) << 16) | (xxhash64(doc_id) & 65535)")
    limit = F.lit((1 << VALUE_BITS) - 1)
    values = (F.greatest(F.lit(0), F.least(limit, F.coalesce(d, F.lit(0)))).cast("bigint") for d in dimensions)
    return F.array(*(F.shiftleft(v, TIE_BITS).bitwiseOR(tie) for v in values))


def text_bytes() -> Column:
    """Weight of a document: its UTF-8 bytes and one more."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")


def grow(rows: DataFrame, n_dims: int, shards: int) -> Tree:
    """The tree over ``rows`` (node 1, keys, size) whose leaves hold at most about a ``shards``-th of all bytes each."""
    spark = rows.sparkSession
    widest, tree, leaves, parts, total = None, [], [], {1: shards}, 0
    while parts:
        open_nodes = _numbers(spark, "node bigint, parts bigint", list(parts.items()))
        of_level = rows.join(F.broadcast(open_nodes), "node")
        ends = [f(F.col("keys")[d]).alias(f"{f.__name__}_{d}") for d in range(n_dims) for f in (F.min, F.max)]
        found = of_level.groupBy("node", "parts").agg(F.sum("size").alias("size"), *ends).collect()
        spans = {r["node"]: [(r[f"min_{d}"], r[f"max_{d}"]) for d in range(n_dims)] for r in found}
        total = total or sum(r["size"] for r in found)
        widths = {node: [(b >> TIE_BITS) - (a >> TIE_BITS) for a, b in span] for node, span in spans.items()}
        widest = widest or [max(w, 1) for w in widths.get(1, [1] * n_dims)]
        leaves += [node for node, count in parts.items() if count == 1 or node not in spans]
        searched = []
        for r in found:
            node, count = r["node"], r["parts"]
            if count > 1:
                dim = max(range(n_dims), key=lambda d: widths[node][d] / widest[d])
                searched.append((node, dim, *spans[node][dim], r["size"] * (count // 2) / count))
        cuts = _medians(of_level, searched)
        if cuts:
            tree.append(cuts)
            rows = descend(rows, cuts)
        halves = {s.node: parts[s.node] // 2 for s in cuts}
        parts = {2 * n: k for n, k in halves.items()} | {2 * n + 1: parts[n] - k for n, k in halves.items()}
    by_place = sorted(leaves, key=lambda node: bin(node)[3:])
    return Tree(tree, {node: shard for shard, node in enumerate(by_place)}, total)


def _medians(rows: DataFrame, searched: list[tuple]) -> list[Split]:
    """For each (node, dim, least key, greatest key, goal) the cut whose bytes on the left come nearest to the goal."""
    done, before = [], {node: 0 for node, *_ in searched}
    while searched:
        ranges = [(n, d, low, max(1, -(-(high - low + 1) // RANGES)), float(goal - before[n])) for n, d, low, high, goal in searched]
        wanted = _numbers(rows.sparkSession, "node bigint, dim int, low bigint, width bigint, goal double", ranges)
        key = F.get("keys", F.col("dim"))
        inside = rows.select("node", "keys", "size").join(F.broadcast(wanted), "node").withColumn("key", key)
        nth = F.expr("(key - low) div width")
        histogram = (
            inside.where((F.col("key") >= F.col("low")) & (nth < RANGES))
            .groupBy("node", "goal", nth.alias("nth"))
            .agg(F.sum("size").alias("size"), F.min("key").alias("least"), F.max("key").alias("greatest"))
        )
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("nth"))
        crossing = histogram.withColumn("upto", upto).where("upto >= goal").groupBy("node").agg(F.min_by(F.struct("*"), "nth").alias("r"))
        places, again = {row["node"]: row["r"] for row in crossing.collect()}, []
        for node, dim, _, _, goal in searched:
            r = places[node]
            left, own = before[node] + r["upto"] - r["size"], r["size"]
            if r["least"] < r["greatest"]:
                before[node] = left
                again.append((node, dim, r["least"], r["greatest"], goal))
            else:
                done.append(Split(node, dim, r["least"] if left + own - goal <= goal - left else r["least"] - 1))
        searched = again
    return done


def descend(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """``rows`` (node, keys, ...) moved from split nodes to their halves. There are fewer splits than shards."""
    if splits[0].node == 1:
        root = splits[0]
        return rows.withColumn("node", 2 + (F.col("keys")[root.dim] > root.cut).cast("bigint"))
    table = _numbers(rows.sparkSession, "node bigint, dim int, cut bigint", [(s.node, s.dim, s.cut) for s in splits])
    lower = F.col("node") * 2 + (F.get("keys", F.col("dim")) > F.col("cut")).cast("int")
    moved = rows.join(F.broadcast(table), "node", "left").withColumn("node", F.coalesce(lower, "node"))
    return moved.select(*rows.columns)


def plan_shards(docs: DataFrame, dimensions: list[Column], shards: int) -> Tree:
    """The tree for ``docs`` (doc_id, text and the columns of the dimensions)."""
    root = F.lit(1).cast("bigint").alias("node")
    rows = written(docs.select(root, row_keys(dimensions).alias("keys"), text_bytes().alias("size")), "document-keys")
    return grow(rows, len(dimensions), shards)


def _own_columns(schema: T.StructType) -> list[str]:
    return [c for c in schema.names if c.lower() not in ("shard", "slot")]


def write_shards(docs: DataFrame, tree: Tree, dimensions: list[Column], path: str) -> None:
    """Write ``docs`` as Parquet to a folder ``shard=N`` for each shard below ``path``.

    Columns of ``docs`` named shard or slot are left out. Null texts have one byte, null ids are
    like any other, and rows that share id and text stay together.
    """
    placed = docs.select(
        F.struct(*_own_columns(docs.schema)).alias("doc"), F.lit(1).cast("bigint").alias("node"), row_keys(dimensions).alias("keys")
    )
    for splits in tree.levels:
        placed = descend(placed, splits)
    numbers = _numbers(docs.sparkSession, "node bigint, shard int", list(tree.leaves.items()))
    tasks = max(TASKS_PER_SHARD, tree.size // len(tree.leaves) // TASK_BYTES + 1)
    task = F.pmod(F.col("keys")[0], F.lit(tasks))
    spread = placed.join(F.broadcast(numbers), "node").repartition(tasks * len(tree.leaves), "shard", task)
    spread.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Written documents with their ``shard`` and their ``slot`` in it, gapless from 0: rows of earlier files, then file order.

    ``schema`` is that of the documents before they were written; its columns named shard or slot are left out.
    """
    own = _own_columns(schema)
    docs = spark.read.schema(T.StructType([schema[c] for c in own]).add("shard", T.IntegerType())).parquet(path)
    rows = docs.select(
        F.struct(*own).alias("doc"), "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth")
    )
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("rows"))
    files = written(files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")), "shard-files")
    if files.count() <= BROADCAST_ROWS:
        files = F.broadcast(files)
    return rows.join(files, "file").select("doc.*", "shard", (F.col("first") + F.col("nth")).alias("slot"))
