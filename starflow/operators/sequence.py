"""Ordered-sequence operators that stay balanced when one key is huge.

A window partitioned by city alone sends all of a city's rows to one task;
a city holding a large share of the polls would then dominate the job.  The
operators here split each key's sequence into time buckets (days), work
inside the buckets, and stitch bucket borders together through a small
per-(key, bucket) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                         values: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the previous row
    of the same key in ``order_by`` order, and ``has_prev``.

    ``bucket`` must be consistent with the order (for instance the day of the
    ordering time).  Rows are ranked within (key, bucket); the first row of a
    bucket takes the last row of the key's latest earlier bucket, found by a
    window over one row per (key, bucket)."""
    keys, order_by, values = list(keys), list(order_by), list(values)
    tagged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    with_lag = (tagged.withColumn("_prev", F.lag(packed).over(inner))
                .withColumn("_first", F.row_number().over(inner) == 1)
                .withColumn("_is_last", F.lead(F.lit(1)).over(inner).isNull()))
    # the last row of each bucket comes from the same windowed rows, so both
    # branches share one exchange and the input is scanned once
    last_of_bucket = with_lag.filter("_is_last").select(*keys, "_bucket", packed.alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    borders = last_of_bucket.select(*keys, "_bucket", F.lag("_last").over(across).alias("_border"))
    joined = with_lag.join(borders, [*keys, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_border")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    return out.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_p").isNotNull().alias("has_prev"),
        *[F.col("_p").getField(v).alias(f"prev_{v}") for v in values],
    )


def runs_of_consecutive(df: DataFrame, keys: Sequence[str], step_index: str,
                        max_gap: int = 1) -> DataFrame:
    """Label maximal runs of rows whose integer ``step_index`` values follow
    each other with gaps of at most ``max_gap``: adds ``run_id`` (the first
    index of the run).  ``df`` is one row per (key, index), already reduced
    to a bounded series such as hours."""
    w = Window.partitionBy(*keys).orderBy(step_index)
    gap = F.col(step_index) - F.lag(step_index).over(w)
    starts = df.withColumn("_start", F.when(gap.isNull() | (gap > max_gap), F.col(step_index)))
    run = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return starts.withColumn("run_id", run).drop("_start")


def exact_group_median(df: DataFrame, keys: Sequence[str], value: str,
                       name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count), nulls ignored.

    Values are first counted per (group, value) with a partial aggregate, so
    a group's work is bounded by its number of distinct values, not its rows;
    a running count over that histogram finds the middle ranks."""
    keys = list(keys)
    hist = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    cum = hist.withColumn("_to", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(total))
    cum = cum.withColumn("_from", F.col("_to") - F.col("_c") + 1)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    picks = cum.select(
        *keys, "_n",
        F.when((F.col("_from") <= lo) & (lo <= F.col("_to")), F.col(value)).alias("_lo"),
        F.when((F.col("_from") <= hi) & (hi <= F.col("_to")), F.col(value)).alias("_hi"),
    )
    med = picks.groupBy(*keys).agg(F.first("_n").alias("_n"), F.max("_lo").alias("_lo"),
                                   F.max("_hi").alias("_hi"))
    return med.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(name),
                      F.col("_n").alias(f"{name}_count"))
