"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starflow.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under ``spark.checkpoint.dir`` and
    read it back: later steps read files that survive a lost executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
