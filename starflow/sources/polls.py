"""The raw poll log: declared-schema reads, deduplication, parsing and quarantine.

A poll row holds both responses for one city at one fetch time.  A poll is
*complete* when both statuses are 200 and both bodies parse as JSON objects;
only complete polls reach the star.  Redelivered copies repeat a row exactly,
so a poll is identified by ``poll_id`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions import is_json_object, parse_payload
from starflow.schemas import POLL_SCHEMA, POLLUTION_PAYLOAD, WEATHER_PAYLOAD

# Reasons a poll cannot be stored, in the order they are tested.
QUARANTINE_REASONS = [
    "weather_no_answer",
    "weather_status",
    "pollution_no_answer",
    "pollution_status",
    "weather_unparseable",
    "pollution_unparseable",
]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy parsing.

    A large log arrives as many files and splits and is left alone; a small
    one stored in few row groups would otherwise parse on a few cores."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the poll log with its declared schema."""
    return spread(spark.read.schema(POLL_SCHEMA).parquet(path))


def keep_complete_polls(polls: DataFrame) -> DataFrame:
    """Keep a poll only when both responses have status 200 (bodies unchecked).
    This filter reaches the scan, which then skips the bodies of failed polls."""
    return polls.filter((F.col("weather_status") == 200) & (F.col("pollution_status") == 200))


def poll_outcome(polls: DataFrame) -> DataFrame:
    """Add ``weather_ok`` / ``pollution_ok`` (body is a JSON object) and
    ``reason``, the first reason the poll cannot be stored (null when complete)."""
    ws, ps = F.col("weather_status"), F.col("pollution_status")
    w_ok = is_json_object("weather_body")
    p_ok = is_json_object("pollution_body")
    reason = (
        F.when(ws.isNull(), "weather_no_answer")
        .when(ws != 200, "weather_status")
        .when(ps.isNull(), "pollution_no_answer")
        .when(ps != 200, "pollution_status")
        .when(~w_ok, "weather_unparseable")
        .when(~p_ok, "pollution_unparseable")
    )
    return polls.withColumn("reason", reason)


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id.  Copies are identical, so any copy will do; the
    aggregate is partial (map-side) and keyed by poll_id, which has no skew."""
    return polls.dropDuplicates(["poll_id"])


def complete_polls(polls: DataFrame) -> DataFrame:
    """Distinct complete polls with all their raw columns."""
    return distinct_polls(poll_outcome(keep_complete_polls(polls)).filter(F.col("reason").isNull()).drop("reason"))


def quarantine(polls: DataFrame) -> DataFrame:
    """Every distinct poll that cannot be stored, with the first reason that applies."""
    bad = poll_outcome(polls).filter(F.col("reason").isNotNull())
    return distinct_polls(
        bad.select("poll_id", "city", "fetched_at", "weather_status", "pollution_status", "reason")
    )


def parsed_polls(polls: DataFrame, weather_schema=WEATHER_PAYLOAD,
                 pollution_schema=POLLUTION_PAYLOAD, dedup: bool = True) -> DataFrame:
    """Distinct complete polls with both bodies parsed: columns poll_id, city,
    fetched_at, received_at, ``w`` (weather struct) and ``p`` (pollution struct).

    Bodies are parsed before the deduplicating shuffle so that only typed
    fields, not raw JSON text, cross the network.  Results built only from
    distinct values or first-seen minima (every star table, the readings) are
    the same with or without redelivered copies; they pass ``dedup=False``
    and skip that shuffle of the largest table altogether.
    """
    ok = poll_outcome(keep_complete_polls(polls)).filter(F.col("reason").isNull())
    parsed = ok.select(
        "poll_id", "city", "fetched_at", "received_at",
        parse_payload("weather_body", weather_schema).alias("w"),
        parse_payload("pollution_body", pollution_schema).alias("p"),
    )
    return distinct_polls(parsed) if dedup else parsed


def reported_payloads(polls: DataFrame) -> tuple[T.StructType, T.StructType]:
    """The payload schemas with every measure that complete polls report: the
    fields under a weather body's ``main`` and the pollution components.  Only
    their names, which are few, reach the driver."""
    ok = poll_outcome(polls).where("reason IS NULL")
    names = F.inline(F.array(
        F.struct(F.lit("main").alias("part"), F.json_object_keys(F.get_json_object("weather_body", "$.main")).alias("names")),
        F.struct(F.lit("components").alias("part"),
                 F.json_object_keys(F.get_json_object("pollution_body", "$.list[0].components")).alias("names"))))
    found = sorted(tuple(r) for r in ok.select(names).select("part", F.explode("names")).distinct().collect())

    def with_measures(schema: T.StructType, part: str) -> T.StructType:
        known = schema[part].dataType
        new = [T.StructField(name, T.DoubleType()) for where, name in found if where == part and name not in known.names]
        return T.StructType([T.StructField(f.name, T.StructType(known.fields + new)) if f.name == part else f
                             for f in schema.fields])

    reading = with_measures(POLLUTION_PAYLOAD["list"].dataType.elementType, "components")
    return with_measures(WEATHER_PAYLOAD, "main"), T.StructType(
        [POLLUTION_PAYLOAD["coord"], T.StructField("list", T.ArrayType(reading))])
