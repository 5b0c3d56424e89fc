"""Structured Streaming over the poll log.

The poll log arrives as Parquet files in arrival order.  No watermark is
used anywhere: the star accepts late polls whatever their age, and an NTZ
fetch time could not carry one.  State lives in two places:

* the star refresh keeps its state in the stored star itself; each
  micro-batch is folded in by ``foreachBatch`` and committed in the star's
  commit log under the stream's id and epoch, so a replayed epoch is skipped
  and other streams, or a new checkpoint, never pass for one;
* the aggregating streams keep Spark state (deduplicated poll ids, group
  aggregates) in the query checkpoint and append every updated group, tagged
  with its epoch, to an update log whose latest row per group is the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starflow.functions import floor_hour
from starflow.plans import star
from starflow.plans.observations import observation_pair, pollution_observations
from starflow.schemas import POLL_SCHEMA
from starflow.sources.polls import parsed_polls
from starflow.sources.store import StarStore


class StopAfterCommit(RuntimeError):
    """Raised inside a micro-batch to stop a stream right after a commit."""


def poll_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The poll log read as a stream of Parquet files, oldest file first; a
    micro-batch takes all files that have arrived, or at most the given number."""
    reader = spark.readStream.schema(POLL_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps for the life of its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def fold_batch_into_star(store: StarStore, checkpoint: str, pairing: str = "city",
                         stop_after: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function growing the star with one micro-batch.
    ``stop_after`` stops the stream once that many batches are committed."""

    def fold(batch: DataFrame, epoch_id: int) -> None:
        parsed = parsed_polls(batch, dedup=False).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            w, p = observation_pair(parsed)
            star.grow_star(store, w, p, pairing=pairing, epoch=epoch_id,
                           stream=stream_id(store.spark, checkpoint), both_feeds_checked=True,
                           persist_inputs=False)
        finally:
            parsed.unpersist()
        if stop_after is not None and store.log.read().filter(F.col("epoch").isNotNull()).count() >= stop_after:
            raise StopAfterCommit(f"stopped after epoch {epoch_id}")

    return fold


def refresh_star_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                        trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                        pairing: str = "city", stop_after: int | None = None) -> StreamingQuery:
    """Fold newly arrived polls into the five star tables, micro-batch by
    micro-batch.  ``trigger`` is 'availableNow' (process what has arrived,
    then stop) or a processing-time interval such as '1 hour'."""
    store = StarStore(spark, store_root)
    writer = (poll_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(fold_batch_into_star(store, checkpoint, pairing, stop_after))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream; a deliberate stop is not an error."""
    from pyspark.errors import StreamingQueryException

    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if "StopAfterCommit" not in str(err) and "stopped after epoch" not in str(err):
            raise


# ----------------------------------------------------- aggregating streams


def dedup_polls(stream: DataFrame) -> DataFrame:
    """Each poll_id once, at its first arrival.  The seen ids are kept in the
    checkpointed state store for as long as the query runs, since a copy may
    arrive any time later."""
    return stream.dropDuplicates(["poll_id"])


def complete_poll_rows(stream: DataFrame) -> DataFrame:
    """Complete polls of a stream, parsed and deduplicated (stateful), with
    their pollution reading and fetch time."""
    return pollution_observations(parsed_polls(dedup_polls(stream), dedup=False))


def hourly_city_aqi(stream: DataFrame) -> DataFrame:
    """Running aggregates per (city, hour of pollution_dt) over distinct complete polls."""
    p = complete_poll_rows(stream).filter(F.col("pollution_dt").isNotNull())
    return p.groupBy("city", floor_hour("pollution_dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.max("pollution_main_aqi").alias("max_aqi"),
        F.avg("pollution_components_pm2_5").alias("mean_pm2_5"))


def high_aqi_alerts(stream: DataFrame, level: int = 5) -> DataFrame:
    """One alert per city and UTC day: the earliest-fetched distinct complete
    poll reporting ``level``, revised when an earlier one arrives late."""
    p = complete_poll_rows(stream).filter(F.col("pollution_main_aqi") == level)
    g = p.groupBy("city", F.col("fetched_at").cast("date").alias("date")).agg(
        F.min(F.struct("fetched_at", "poll_id", F.col("pollution_components_pm2_5").alias("pm2_5")))
        .alias("_first"), F.count(F.lit(1)).alias("candidates"))
    return g.select("city", "date", F.col("_first.poll_id").alias("poll_id"),
                    F.col("_first.fetched_at").alias("fetched_at"),
                    F.col("_first.pm2_5").alias("pm2_5"), "candidates")


def write_update_log(aggregates: DataFrame, log_path: str, checkpoint: str,
                     trigger: str = "availableNow") -> StreamingQuery:
    """Run an aggregating stream in update mode, appending each micro-batch's
    updated groups with their epoch to a Parquet update log."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        # a replayed epoch rewrites its own folder, so the log stays exact
        batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{log_path}/epoch={epoch_id}")

    writer = (aggregates.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def latest_per_group(spark: SparkSession, log_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current value of every group of an update log: its row of the latest epoch."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("_epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def write_dedup_stream(stream: DataFrame, out_path: str, checkpoint: str,
                       trigger: str = "availableNow") -> StreamingQuery:
    """Pass each poll through once to an append-only Parquet sink; the file
    sink's log and the state store make restarts exactly-once."""
    writer = (dedup_polls(stream).writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()
