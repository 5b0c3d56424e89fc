"""Generic star-maintenance operators: hour buckets, dense keys and fact appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions import floor_hour
from starflow.operators.keys import anti_join_null_safe, first_per_key, number_rows


def distinct_hours(df: DataFrame, col: str, order_by: Sequence[str]) -> DataFrame:
    """Distinct hour buckets of a time column (nulls skipped), each with
    ``first``, the struct of ``order_by`` values where it first appeared."""
    hours = df.filter(F.col(col).isNotNull()).withColumn("date_time", floor_hour(col))
    return first_per_key(hours, ["date_time"], list(order_by), [])


def assign_keys(df: DataFrame, name: str, order_by: Sequence, start: int = 0,
                bucket_by: Sequence | None = None) -> DataFrame:
    """Dense, zero-based (or ``start``-based) surrogate keys in ``order_by`` order."""
    return number_rows(df, name, list(order_by), bucket_by=bucket_by, start=start)


def append_facts(existing: DataFrame, new: DataFrame, sk: str, mode: str = "new_only") -> DataFrame:
    """Rows to add to a fact history: the distinct new rows (all columns but
    ``sk``) that are not stored yet, nulls comparing equal, keyed from the
    stored maximum + 1.  ``mode="replay"`` appends every new row again, as a
    history whose stored rows carry keys that new rows lack would."""
    cols = [c for c in new.columns if c != sk]
    rows = new.select(*cols).distinct()
    if mode == "new_only":
        rows = anti_join_null_safe(rows, existing.select(*cols), cols)
    elif mode != "replay":
        raise ValueError(f"unknown mode {mode!r}")
    top = existing.agg(F.max(sk)).first()[0]
    start = 0 if top is None else int(top) + 1
    keyed = number_rows(rows, sk, cols, start=start)
    return keyed.select(sk, *cols)
