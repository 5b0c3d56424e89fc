"""Deduplication, first-seen selection and dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by the helpers below.
BROADCAST_ROW_LIMIT = 2_000_000


def distinct_rows(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Whole-row distinct (nulls compare equal), ignoring ``exclude`` columns."""
    cols = [c for c in df.columns if c not in exclude]
    return df.select(*cols).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Keep the first row per key by a total order.

    ``min`` over a struct led by the ordering columns is a partial (map-side)
    aggregate, so a key holding a large share of the rows costs no more than
    any other.  Returns ``keys``, a ``first`` struct of the ordering columns,
    and the values of that first row.
    """
    packed = F.min(F.struct(*[F.col(c) for c in [*order_by, *values]])).alias("_m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(
        *keys,
        F.struct(*[F.col("_m").getField(c).alias(c) for c in order_by]).alias("first"),
        *[F.col("_m").getField(c).alias(c) for c in values],
    )


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition comparing columns with ``<=>`` (null equals null)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def anti_join_null_safe(new: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose ``cols`` match no row of ``existing``; null matches null."""
    right = existing.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [new[c].eqNullSafe(right[f"_r_{c}"]) for c in cols])
    return new.join(right, cond, "left_anti")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows; otherwise
    leave the join to a shuffle.  ``rows`` skips the count when already known."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def number_rows(df: DataFrame, name: str, order_by: Sequence[Column | str],
                bucket_by: Sequence[Column | str] | None = None, start: int = 0,
                buckets: int | None = None, span: str | None = None,
                held: list[DataFrame] | None = None) -> DataFrame:
    """Add dense keys ``start, start+1, ...`` in ``order_by`` order.

    A single global window would move every row to one task.  Instead rows are
    ranked within buckets; bucket sizes are counted into a small table whose
    running sum gives each bucket's offset.  ``bucket_by`` must be coarser
    than, and consistent with, ``order_by`` (all rows of a lower bucket come
    first), such as the day of a first-seen time.  Without it the order is left
    open: buckets are hashes of the ordering columns and keys are still dense,
    unique and deterministic.

    A row takes as many keys as its column ``span`` says (one without it) and
    gets the first of them, so rows can be numbered before each becomes several.

    Rows are read twice, to count the buckets and to rank within them.  With
    ``held`` they are computed only once: it takes what is persisted here, for
    the caller to release after the result is written.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if bucket_by is None:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_cols = [F.pmod(F.xxhash64(*order_cols), F.lit(n)).alias("_b0")]
    else:
        bucket_cols = [
            (F.col(c) if isinstance(c, str) else c).alias(f"_b{i}") for i, c in enumerate(bucket_by)
        ]
    bnames = [f"_b{i}" for i in range(len(bucket_cols))]
    tagged = df.select("*", *bucket_cols)
    if held is not None:
        tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(tagged)
    within = Window.partitionBy(*bnames).orderBy(*order_cols)
    upto = F.row_number().over(within) if span is None else (
        F.sum(span).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(span) + 1)
    local = tagged.withColumn("_rn", upto)
    counts = tagged.groupBy(*bnames).agg((F.count(F.lit(1)) if span is None else F.sum(span)).alias("_n"))
    running = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *bnames, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off")
    )
    offsets = offsets.select(*[F.col(b).alias(f"_o{b}") for b in bnames], "_off")
    cond = reduce(lambda a, b: a & b, [local[b].eqNullSafe(offsets[f"_o{b}"]) for b in bnames])
    keyed = local.join(F.broadcast(offsets), cond, "inner")
    key = (F.lit(start) + F.col("_off") + F.col("_rn") - F.lit(1)).cast("bigint")
    return keyed.select(key.alias(name), *[F.col(f"`{c}`") for c in df.columns])
