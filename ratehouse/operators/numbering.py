"""Dense surrogate keys 1..n in a given order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order (Spark samples the boundaries),
sorted inside each partition and tagged with their partition and position.
The tagged rows are frozen with a reliable checkpoint, so the partition sizes
counted afterwards describe exactly the rows that get numbered, even when an
executor is lost and tasks rerun. A row's key is ``start`` + the rows of all
earlier partitions + its position.

The order should be total (add tie-breaking columns), so that equal keys
cannot land in a different order on a rerun.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
#: Rows that share a running count, and numbered rows that one task makes of them.
GROUP_ROWS, TASK_ROWS = 20_000, 5_000_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    frozen = tagged.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, not by the data.
    sizes = sorted(
        (r["_part"], r["_n"]) for r in frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], int(start)
    for part, size in sizes:
        offsets.append((int(part), running))
        running += int(size)
    if not offsets:
        return frozen.drop("_part", "_mid").withColumn(id_col, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    return (
        frozen.join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, (F.col("_offset") + position + 1).cast("bigint"))
        .drop("_part", "_mid", "_offset")
    )


def number_by_batch(df: DataFrame, order: Sequence[Column], added: Column, id_col: str) -> tuple[DataFrame, dict[int, int]]:
    """The rows ``added`` with keys as batch after batch would give them, and how many each batch added.

    A batch (column ``batch_id``) numbers all its rows in ``order``, after the greatest key
    so far, and then leaves some out, so keys have gaps. Here all rows of all batches are
    numbered in one order, and each batch's numbers move down by what earlier batches left free at their end.
    """
    numbered = number_rows(df.withColumn("_added", added), [F.col("batch_id").asc(), *order], "_number")
    is_added = F.col("_added")
    ends = numbered.groupBy("batch_id").agg(
        F.max("_number").alias("last"), F.max(F.when(is_added, F.col("_number"))).alias("last_added"), F.count_if(is_added).alias("n")
    )
    # One row for each batch that has rows.
    moved, counts, free, before = {}, {}, 0, 0
    for r in sorted(ends.collect(), key=lambda r: r["batch_id"]):
        moved[int(r["batch_id"])], counts[int(r["batch_id"])] = free, r["n"]
        free += r["last"] - (r["last_added"] or before)
        before = r["last"]
    shift = F.array(*(F.lit(moved.get(b, 0)).cast("bigint") for b in range(max(moved, default=0) + 1)))[F.col("batch_id").cast("int")]
    return numbered.where(is_added).withColumn(id_col, F.col("_number") - shift).drop("_added", "_number"), counts


def number_held_rows(
    df: DataFrame, order: Sequence[Column], copies: Column, held: Mapping[int, Column], added: Mapping[int, Column], id_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """What :func:`number_by_batch` gives for rows that many batches number again, and how many each batch added.

    ``held`` and ``added`` say for each batch, in ascending order, whether it numbers a row and
    whether it then keeps it, ``copies`` times in both cases. The rows are sorted and stored once, not once a
    batch: a key is the number of rows that the batch holds before this one, after the keys of earlier batches.
    """
    rows = number_rows(df.withColumn("_copies", copies), order, "_row")
    row, n = F.col("_row"), F.col("_copies")
    found = rows.agg(*(F.max(F.when(a, row)) for a in added.values()), *(F.sum(F.when(a, n)) for a in added.values())).first()
    last, counts = (dict(zip(added, (v or 0 for v in part))) for part in (found[: len(added)], found[len(added) :]))

    # Numbers after the last row that a batch adds stay free for the next batch.
    used = {b: F.when(held[b] & (row <= last[b]), n).otherwise(0) for b in added}
    rows = rows.withColumn("_group", F.floor(row / GROUP_ROWS))
    groups = rows.groupBy("_group").agg(*(F.sum(used[b]).alias(f"_before_{b}") for b in added)).checkpoint()
    totals = groups.agg(*(F.sum(f"_before_{b}") for b in added)).first()
    starts = dict(zip(added, accumulate((v or 0 for v in totals), initial=0)))
    # One row for each group, so one task can add them up.
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select(
        "_group", *((F.coalesce(F.sum(f"_before_{b}").over(earlier), F.lit(0)) + starts[b]).alias(f"_before_{b}") for b in added)
    )
    in_group = Window.partitionBy("_group").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    dealt = rows.repartition(1 + sum(counts.values()) // TASK_ROWS, "_group")
    running = dealt.select("*", *(F.coalesce(F.sum(used[b]).over(in_group), F.lit(0)).alias(f"_within_{b}") for b in added))
    steps = F.array(
        *(
            F.struct(
                F.when(added[b], F.lit(b).cast("bigint")).alias("batch_id"),
                (F.col(f"_before_{b}") + F.col(f"_within_{b}")).alias("_passed"),
            )
            for b in added
        )
    )
    kept = running.join(F.broadcast(before), "_group").select(*df.columns, "_copies", F.inline(steps)).where("batch_id is not null")
    numbered = kept.select(*df.columns, "batch_id", "_passed", F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("_copy"))
    return numbered.withColumn(id_col, F.col("_passed") + F.col("_copy")).drop("_passed", "_copy"), counts
