"""Exact deduplication by a tree of merged digest runs, in DataFrame operations.

Each input partition is first reduced to a run: its distinct digests, each
with the identifier that would stay and the number of rows.  Runs then meet in
rounds: ``fan_in`` neighbouring runs are merged into one by grouping on
(merged run, digest), until a single run is left.  Copies inside a run are
combined before every exchange, so a digest shared by a third of all rows
arrives as one row per run, never as a group of documents.

A digest is SHA-256 of the text together with its byte length and a second,
independent 64-bit hash; rows count as equal only if all three agree at every
level.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.tables import stored
from starflow.session import read_table

_KEYS = ["text_sha256", "_bytes", "_check"]


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: identifier, scan partition and text digest.  A
    null text counts as empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.spark_partition_id().alias("_run"),
                       F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("_bytes"),
                       F.xxhash64(text).alias("_check"))


def merge_runs(rows: DataFrame, n_runs: int, fan_in: int = 16, keep: str = "largest") -> DataFrame:
    """Merge digest runs in rounds; one row per distinct digest is left, with
    ``keep_id`` and ``group_size``."""
    pick = {"largest": F.max, "smallest": F.min}[keep]
    runs = rows.select("_run", *_KEYS, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    for _ in range(max(1, math.ceil(math.log(max(n_runs, 2), fan_in)))):
        runs = (runs.withColumn("_run", F.floor(F.col("_run") / fan_in).cast("int"))
                .groupBy("_run", *_KEYS)
                .agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return runs.drop("_run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """Say for every document which of its exact copies stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256; one row per input
    row.  ``keep`` chooses the largest or smallest identifier of equal texts.
    Null and empty texts are equal to each other.  Rows repeated under one
    identifier all carry it as theirs.  An empty table gives an empty result;
    columns other than the two named are ignored.
    """
    rows = stored(digests(docs, id_col, text_col), "digests")
    n_runs = (rows.agg(F.max("_run")).first()[0] or 0) + 1
    merged = merge_runs(rows, n_runs, keep=keep)
    return (rows.join(merged, _KEYS)
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the copy with the largest identifier stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
