"""Keyed upserts (MERGE) on immutable tables, one at a time or as a replayed history.

Merge rules, applied per batch:

* A staged row whose key has exactly one source row takes that row's values,
  NULLs included, and ``last_updated`` becomes the batch clock. All staged
  copies of a key are updated.
* Source rows whose key is not staged are all inserted, duplicates included,
  stamped with the batch clock. Nothing is deleted.
* A staged key matched by two or more source rows fails the whole batch, which
  then changes nothing.

Replaying batches 1..B one merge at a time would build a plan B merges deep.
Instead :func:`replay_merges` computes the end state directly. Once the failed
batches are known, the rows of a key after the replay are the rows of the first
batch that staged it, carrying the values of the last batch that touched it
when that batch came later. That is one window over the lines of a key, so one
shuffle, whatever the number of batches.

Which batches fail depends on earlier failures, so it is resolved in order, on
the Spark driver, from a per-batch summary: for each batch, whether a conflict
hits a key staged by the full load, and the set of earlier batches that staged
a conflicting key. That summary has at most one row per scheduled batch and
at most one entry per earlier batch, so its size is bounded by the schedule,
never by the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.storage import written


class MergeConflictError(RuntimeError):
    """A staged key is matched by more than one source row."""


def _ones() -> Column:
    return F.count(F.lit(1))


def repeated_in_daily_batch(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys and ``batch_id`` that two or more lines of one daily batch carry.

    Only they can conflict, and they are few. So the full load is not shuffled to find
    them, and they are stored, which tells Spark their size: it broadcasts them to all lines.
    """
    counted = lines.where("batch_id > 0").groupBy(*keys, "batch_id").agg(_ones().alias("n"))
    return written(counted.where("n >= 2").select(*keys, "batch_id"), "repeated-keys")


def batch_conflicts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that two or more lines of one daily batch carry, with that batch's earlier history.

    ``lines`` holds ``batch_id`` plus the key columns, batch 0 being the full
    load. Output: keys, ``batch_id``, ``n_source`` (lines of the key in that
    batch), ``from_full`` (the full load staged the key) and ``earlier`` (daily
    batches before this one that carry the key).
    """
    repeated = repeated_in_daily_batch(lines, keys).select(*keys).distinct()
    per_key = (
        lines.join(repeated, list(keys), "left_semi")
        .groupBy(*keys, "batch_id")
        .agg(_ones().alias("n"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("batch_id", "n")).alias("hist"))
    )
    hot = per_key.select(
        *keys,
        "hist",
        F.explode(F.filter("hist", lambda h: (h["batch_id"] > 0) & (h["n"] >= 2))).alias("c"),
    )
    b = F.col("c.batch_id")
    return hot.select(
        *keys,
        b.alias("batch_id"),
        F.col("c.n").alias("n_source"),
        F.exists("hist", lambda h: h["batch_id"] == 0).alias("from_full"),
        F.transform(
            F.filter("hist", lambda h: (h["batch_id"] > 0) & (h["batch_id"] < b)),
            lambda h: h["batch_id"],
        ).alias("earlier"),
    )


def resolve_failed_batches(lines: DataFrame, keys: Sequence[str], conflicts: DataFrame | None = None) -> set[int]:
    """Batch ids whose merge fails, given the failures of the batches before them.

    ``conflicts`` may pass in :func:`batch_conflicts` already computed.
    """
    conflicts = batch_conflicts(lines, keys) if conflicts is None else conflicts
    summary = (
        conflicts.groupBy("batch_id")
        .agg(
            F.max(F.col("from_full").cast("int")).alias("from_full"),
            F.array_distinct(F.flatten(F.collect_list("earlier"))).alias("earlier"),
        )
        .collect()
    )
    failed: set[int] = set()
    for row in sorted(summary, key=lambda r: r["batch_id"]):
        staged_before = row["from_full"] == 1 or any(e not in failed for e in row["earlier"])
        if staged_before:
            failed.add(int(row["batch_id"]))
    return failed


def conflicts_with_staging(conflicts: DataFrame, failed: Iterable[int]) -> DataFrame:
    """Conflicting keys already staged when their batch runs (the causes of the batch's failure).

    ``conflicts`` is the output of :func:`batch_conflicts`.
    """
    failed_list = sorted(set(failed))
    staged_before = F.col("from_full") | F.exists(
        "earlier", lambda e: ~e.isin(failed_list) if failed_list else F.lit(True)
    )
    return conflicts.where(staged_before).drop("from_full", "earlier")


def replay_merges(
    lines: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    failed: Iterable[int] = (),
) -> DataFrame:
    """Staged rows after the full load (batch 0) and every daily merge in ``lines``.

    ``lines`` holds ``batch_id``, ``as_of`` (the batch clock), the keys and the
    values; batch 0 rows are the initial staging. Batches in ``failed`` are
    skipped. Output: keys, values and ``last_updated`` (the clock of the last
    batch that touched the row, NULL if none).
    """
    failed_list = sorted(set(failed))
    ok = lines.where(~F.col("batch_id").isin(failed_list)) if failed_list else lines
    of_key = Window.partitionBy(*keys)
    state = ok.select(
        "*",
        F.min("batch_id").over(of_key).alias("_first"),
        F.max(F.struct(F.col("batch_id").alias("b"), F.col("as_of").alias("t"), *values)).over(of_key).alias("_last"),
    )
    later = F.col("_last.b") > F.col("_first")
    base = state.where(F.col("batch_id") == F.col("_first"))
    return base.select(
        *keys,
        *[F.when(later, F.col(f"_last.{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(later, F.col("_last.t"))
        .when(F.col("_first") > 0, F.col("as_of"))
        .otherwise(F.lit(None))
        .cast("timestamp_ntz")
        .alias("last_updated"),
    )


CONFLICT_FLAG = "_conflict"


def merge_once(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    stamp: Column,
    check: bool = True,
    flag: bool = False,
) -> DataFrame:
    """One MERGE of ``source`` into ``target``; a staged key matched by several source rows is an error.

    ``target`` has keys, values and ``last_updated``; ``source`` has keys and
    values. ``stamp`` is the batch clock. NULL keys never match.

    With ``check`` the conflict test runs first and raises
    :class:`MergeConflictError`. With ``flag`` instead, the result carries a
    boolean column ``_conflict`` (true on staged rows matched more than once),
    so a writer can observe it while writing and refuse to publish, without a
    separate pass.
    """
    keys = list(keys)
    if check and not flag:
        multi = source.groupBy(*keys).agg(_ones().alias("n")).where(F.col("n") >= 2)
        hit = multi.join(target.select(*keys), keys, "left_semi")
        if hit.limit(1).count() > 0:
            raise MergeConflictError(f"a staged key on {keys} is matched by several source rows")
    src = source.select(*keys, *[F.col(v).alias(f"_src_{v}") for v in values], F.lit(True).alias("_hit"))
    extra = []
    if flag:
        # Source rows per key, counted on the (small) delta side before the join.
        src = src.withColumn("_src_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        extra = [F.coalesce(F.col("_src_n") >= 2, F.lit(False)).alias(CONFLICT_FLAG)]
    updated = target.join(src, keys, "left").select(
        *keys,
        *[F.when(F.col("_hit"), F.col(f"_src_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(F.col("_hit"), stamp).otherwise(F.col("last_updated")).cast("timestamp_ntz").alias("last_updated"),
        *extra,
    )
    inserted = source.join(target.select(*keys), keys, "left_anti").select(
        *keys,
        *values,
        stamp.cast("timestamp_ntz").alias("last_updated"),
        *([F.lit(False).alias(CONFLICT_FLAG)] if flag else []),
    )
    return updated.unionByName(inserted)
