"""Flat, typed observations from complete polls.

Each complete poll gives one weather row and one pollution row.  Both are
pure projections of the parsed poll (no shuffle beyond the poll-id
deduplication), so they are cheap to recompute and to persist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions import epoch_to_timestamp
from starflow.operators.reshape import flatten_structs, promote_first
from starflow.sources.polls import parsed_polls

WEATHER_TIME_COLUMNS = ["dt", "sys_sunrise", "sys_sunset"]


def weather_rows(payload: DataFrame, keep: list[str], data: str = "w") -> DataFrame:
    """Flatten a weather payload struct column into the observation columns:
    element 0 of ``weather`` promoted to ``weather_*``, nested fields named by
    path, epoch times as zone-less UTC timestamps."""
    body = payload.select(*keep, f"{data}.*")
    flat = flatten_structs(promote_first(body, "weather", "weather"))
    return flat.select(*[
        epoch_to_timestamp(c).alias(c) if c in WEATHER_TIME_COLUMNS else F.col(f"`{c}`")
        for c in flat.columns
    ])


def pollution_rows(payload: DataFrame, keep: list[str], data: str = "p") -> DataFrame:
    """Flatten element 0 of a pollution payload's ``list`` into
    ``pollution_*`` columns; the feed's coordinates are not kept."""
    body = payload.select(*keep, F.col(f"{data}.list").alias("list"))
    flat = flatten_structs(promote_first(body, "list", "pollution"))
    return flat.select(*[
        epoch_to_timestamp(c).alias(c) if c == "pollution_dt" else F.col(f"`{c}`")
        for c in flat.columns
    ])


def weather_observations(parsed: DataFrame) -> DataFrame:
    """One typed weather row per complete poll (see :func:`parsed_polls`)."""
    return weather_rows(parsed, ["poll_id", "city", "fetched_at"])


def pollution_observations(parsed: DataFrame) -> DataFrame:
    """One typed pollution row per complete poll."""
    return pollution_rows(parsed, ["poll_id", "city", "fetched_at"])


def paired_pollution_observations(parsed: DataFrame) -> DataFrame:
    """Pollution rows with the condition code of the same poll's weather body
    (``weather_id``): the as-of pairing, as a projection of one poll row."""
    with_id = parsed.withColumn("_wid", F.get(F.col("w.weather"), 0).getField("id"))
    return pollution_rows(with_id, ["poll_id", "city", "fetched_at", "_wid"]).withColumnRenamed(
        "_wid", "weather_id")


def observation_pair(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weather observations and pollution observations carrying their poll's condition."""
    return weather_observations(parsed), paired_pollution_observations(parsed)


def observations_from_polls(polls: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    return observation_pair(parsed_polls(polls, dedup=dedup))
