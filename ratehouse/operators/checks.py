"""Key and bounds checks that stand in for declared constraints.

Parquet tables enforce neither primary nor foreign keys, so loads run these
queries and refuse to publish when any returns a row. Each check is a single
aggregate or anti join; none collects more than one row to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.ids import DIGITS


class LoadCheckError(RuntimeError):
    """A load produced rows that break a key or bounds rule."""


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise :class:`LoadCheckError` when ``violations`` has any row (reads at most one)."""
    if violations.limit(1).count() > 0:
        raise LoadCheckError(message)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col(key).isNull() | (F.col("n_rows") > 1))
    )


def check_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL child keys with no parent row: one row per (column, value) with its fact count.

    ``parents`` maps a child column to a DataFrame holding that column as its key.
    The child is aggregated per key first, so each anti join sees one row per
    distinct key rather than one per child row.
    """
    out = None
    for col, parent in parents.items():
        counts = (
            child.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_facts"))
        )
        missing = counts.join(parent.select(col).distinct(), col, "left_anti").select(
            F.lit(col).alias("column"), F.col(col).cast("bigint").alias("value"), "n_facts"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


# Bounds of the typed warehouse columns for text feed fields.
INT32_MAX = 2147483647


def is_int32_text(c):
    """Text that is an optional minus and ASCII digits within 32-bit range."""
    return F.coalesce(c.rlike(r"^-?[0-9]+\z") & c.try_cast("int").isNotNull(), F.lit(False))


DECIMAL_TEXT = r"^-?0*[0-9](\.[0-9]{1,2})?\z"


def is_decimal_3_2_text(c):
    """A decimal from -9.99 to 9.99 with at most two digits after the point (``'10.0'`` fails)."""
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def longer_than(c, n: int):
    return F.coalesce(F.length(c) > n, F.lit(False))


def bound_violations(df: DataFrame, rules: Sequence[tuple[str, object]]) -> DataFrame:
    """One row per (line, offending column) for the given (column, is-bad predicate) rules.

    ``df`` must carry ``source``, ``file_name`` and ``line_no``.
    """
    exploded = df.select(
        "source",
        "file_name",
        "line_no",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column"),
                        F.col(col).cast("string").alias("value"),
                        bad.alias("bad"),
                    )
                    for col, bad in rules
                ]
            )
        ).alias("v"),
    )
    return exploded.where(F.col("v.bad")).select(
        "source", "file_name", "line_no", F.col("v.column").alias("column"), F.col("v.value").alias("value")
    )


__all__ = [
    "DIGITS",
    "LoadCheckError",
    "bound_violations",
    "check_foreign_keys",
    "check_primary_key",
    "is_decimal_3_2_text",
    "is_int32_text",
    "longer_than",
    "require_no_rows",
]
