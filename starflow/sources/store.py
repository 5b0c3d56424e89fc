"""Commit-logged Parquet tables: the stored star and published tables.

No transactional table format is assumed.  A table is a folder of Parquet
sub-folders, one per write id (``<table>/batch=<id>``), plus a commit log, a
small Parquet table of ids whose writes finished.  Readers see only committed
ids, so a write that fails part-way is invisible and is simply rewritten by
the next attempt with the same id.  Nothing is ever overwritten while it is
being read.

* :class:`StarStore` appends one batch per run to every star table and
  commits the batch only after all of its tables are written.
* :func:`publish` replaces a published table by writing a complete new
  version and then committing it; until then readers keep the old version.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starflow.schemas import STAR_TABLES
from starflow.session import is_missing

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        # the micro-batch that made the batch, and the stream it belongs to
        T.StructField("epoch", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        # per table: row count after the batch, and the next free surrogate key
        T.StructField("rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("next_keys", T.MapType(T.StringType(), T.LongType())),
        # the first batch to be read: earlier ones are merged into it
        T.StructField("base", T.LongType()),
        # columns and types of the tables, which grow with the measures reported
        T.StructField("layout", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _try_read(spark: SparkSession, schema: T.StructType, path: str, **options) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return None
        raise


class CommitLog:
    """Ids whose writes completed, kept as an append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        df = _try_read(self.spark, _LOG_SCHEMA, self.path)
        return self.spark.createDataFrame([], _LOG_SCHEMA) if df is None else df

    def last(self) -> int | None:
        row = self.read().agg(F.max("batch")).first()
        return None if row is None else row[0]

    def state(self, epoch: int | None = None, stream: str | None = None) -> dict:
        """The last commit (batch, rows, next_keys) and whether ``epoch`` of
        ``stream`` is already committed, in one small job.  Every stream counts
        its own epochs from 0."""
        same = (F.col("epoch") == F.lit(epoch)) & F.col("stream").eqNullSafe(F.lit(stream))
        seen = F.max(F.when(same, 1).otherwise(0)) if epoch is not None else F.lit(0)
        row = self.read().agg(
            F.max_by(F.struct("batch", "rows", "next_keys", "base", "layout"), F.col("batch")).alias("last"),
            seen.alias("seen")).first()
        last = {} if row["last"] is None else row["last"].asDict()
        return {
            "batch": last.get("batch"),
            "base": last.get("base") or 0,
            **{part: dict(last.get(part) or {}) for part in ("rows", "next_keys", "layout")},
            "epoch_seen": bool(row["seen"]),
        }

    def commit(self, batch: int, epoch: int | None = None, rows: Mapping[str, int] | None = None,
               next_keys: Mapping[str, int] | None = None, stream: str | None = None, base: int = 0,
               layout: Mapping[str, str] | None = None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame(
            [(batch, epoch, stream, now, dict(rows or {}), dict(next_keys or {}), base, dict(layout or {}))], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)


def _read_ids(spark: SparkSession, path: str, ddl: str, ids: Column | None) -> DataFrame:
    schema = T.StructType.fromDDL(ddl)
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    df = _try_read(spark, full, path, basePath=path)
    if df is None:
        return spark.createDataFrame([], schema)
    if ids is not None:
        df = df.filter(ids)
    return df.select(*schema.fieldNames())


class StarStore:
    """The five star tables under one root, grown batch by batch."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, str] = STAR_TABLES):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), dict(tables)
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, state: Mapping | None = None) -> DataFrame:
        """Committed rows of a table (empty before the first commit).  Pass the
        log's ``state`` to read several tables as they were at one moment."""
        state = state or self.log.state()
        ddl = state["layout"].get(table, self.tables.get(table))
        if state["batch"] is None:
            return self.spark.createDataFrame([], T.StructType.fromDDL(ddl))
        return _read_ids(self.spark, self.path(table), ddl, F.col("batch").between(state["base"], state["batch"]))

    def data_files(self, table: str, state: Mapping) -> int:
        """How many data files a reader of the table reads."""
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path(table))
        return files.where(F.col("batch").between(state["base"], state["batch"])).select("path").count()


def publish(df: DataFrame, target: str, label: str | None = None) -> int:
    """Replace the published contents of ``target`` by ``df``, known as ``label``.

    The new version is written completely under ``target/batch=<v>`` before
    the commit log names it, so a failed write leaves readers on the previous
    version, never on an empty or partial one.  Returns the new version."""
    spark = df.sparkSession
    log = CommitLog(spark, f"{target.rstrip('/')}/_commits")
    last = log.last()
    version = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={version}")
    log.commit(version, stream=label, base=version)
    return version


def published_labels(spark: SparkSession, target: str) -> set[str]:
    """The labels under which versions of a target were published, the newest
    hundred at most."""
    log = CommitLog(spark, f"{target.rstrip('/')}/_commits").read().where("stream IS NOT NULL")
    return {r[0] for r in log.orderBy(F.desc("batch")).select("stream").limit(100).collect()}


def read_published(spark: SparkSession, target: str, ddl: str) -> DataFrame:
    """The current version of a published table."""
    last = CommitLog(spark, f"{target.rstrip('/')}/_commits").last()
    if last is None:
        return spark.createDataFrame([], T.StructType.fromDDL(ddl))
    return _read_ids(spark, target.rstrip("/"), ddl, F.col("batch") == last)
