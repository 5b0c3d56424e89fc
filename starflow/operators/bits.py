"""Sets of small whole-number keys as bits, so that one row stands for many keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that one row can hold; rows with keys further apart become several.
WIDTH = 60


def base_of(key: str) -> Column:
    """The smallest key that shares a row with ``key``; null for a null key."""
    return F.col(key) - F.pmod(key, F.lit(WIDTH))


def bit_of(key: str) -> Column:
    """The bit that stands for ``key`` in its row."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce(F.pmod(key, F.lit(WIDTH)), F.lit(0)).cast("int"))


def packed(rows: DataFrame, key: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of ``keep`` (all columns but ``key``) with their keys as
    ``_base`` and ``_bits``.  Rows that stand together are joined before they are
    shuffled."""
    keep = [c for c in rows.columns if c != key] if keep is None else keep
    return (rows.select(*keep, base_of(key).alias("_base"), bit_of(key).alias("_bits"))
            .groupBy(*keep, "_base").agg(F.bit_or("_bits").alias("_bits")))


def unpacked(rows: DataFrame, key: str, position: str = "_nth") -> DataFrame:
    """One row for each key of every packed row, with its position among them."""
    held = F.filter(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda i: F.getbit("_bits", i) == 1)
    return (rows.select("*", F.posexplode(held).alias(position, "_bit"))
            .withColumn(key, F.col("_base") + F.col("_bit")).drop("_base", "_bits", "_bit"))
