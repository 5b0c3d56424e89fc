"""Star jobs over a folder of input tables: each takes (spark, data_dir).

``data_dir`` holds the poll log as ``polls.parquet``.  Results are lazy
DataFrames except where a job must write tables (the star build), which it
does under a fresh folder of the session's shared work root.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starflow.operators.bits import packed, unpacked
from starflow.operators.keys import broadcast_if_small
from starflow.plans import star
from starflow.plans.observations import observation_pair, pollution_observations, weather_observations
from starflow.session import new_run_dir
from starflow.sources.polls import parsed_polls, read_polls
from starflow.sources.store import StarStore


def polls_path(data_dir: str) -> str:
    return os.path.join(data_dir, "polls.parquet")


def load_parsed(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    """Complete polls of the poll log with both bodies parsed (distinct by
    poll_id unless ``dedup=False``)."""
    return parsed_polls(read_polls(spark, polls_path(data_dir)), dedup=dedup)


def load_observations(spark: SparkSession, data_dir: str, persist: bool = False,
                      dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Weather observations, and pollution observations carrying their poll's
    condition code.  ``dedup=False`` keeps redelivered copies, for results
    that copies cannot change."""
    parsed = load_parsed(spark, data_dir, dedup)
    if persist:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    return observation_pair(parsed)


def weather_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed weather row per complete poll: first condition, three UTC times."""
    return weather_observations(load_parsed(spark, data_dir))


def pollution_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed pollution row per complete poll from its first reading."""
    return pollution_observations(load_parsed(spark, data_dir))


def date_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension: every observed UTC hour, keys in first-seen order."""
    w, p = load_observations(spark, data_dir, dedup=False)
    return star.build_date_dim(w, p)


def location_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension: one row per city, attributes of its first complete poll."""
    w, _ = load_observations(spark, data_dir, dedup=False)
    return star.build_location_dim(w)


def weather_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The condition dimension: one row per condition code (null included)."""
    w, _ = load_observations(spark, data_dir, dedup=False)
    return star.build_weather_dim(w)


def _dims(spark: SparkSession, data_dir: str):
    w, p = load_observations(spark, data_dir, persist=True, dedup=False)
    return w, p, star.build_dimensions(w, p)


def weather_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hourly weather readings with condition, location and three calendar keys."""
    w, _, dims = _dims(spark, data_dir)
    return star.build_weather_fact(w, dims)


def pollutants_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hourly readings paired with every condition their city showed."""
    w, p, dims = _dims(spark, data_dir)
    return star.build_pollutants_fact(w, p, dims, pairing="city")


def pollutants_fact_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hourly readings paired with the condition of their own poll."""
    w, p, dims = _dims(spark, data_dir)
    return star.build_pollutants_fact(w, p, dims, pairing="asof")


def build_star_into(spark: SparkSession, data_dir: str, root: str, pairing: str = "city",
                    mode: str = "new_only") -> StarStore:
    """Build (or grow) the star stored under ``root`` from the whole poll log."""
    store = StarStore(spark, root)
    parsed = load_parsed(spark, data_dir, dedup=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w, p = observation_pair(parsed)
        star.grow_star(store, w, p, pairing=pairing, mode=mode, both_feeds_checked=True,
                       persist_inputs=False)
    finally:
        parsed.unpersist()
    return store


def build_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all five star tables in one run; rows per written table."""
    store = build_star_into(spark, data_dir, new_run_dir(spark, "star"))
    return star.table_counts(store)


def star_natural_weather_facts(store: StarStore) -> DataFrame:
    """Stored weather facts resolved back to natural values."""
    state = store.log.state()
    wf, dd = store.read("weather_fact", state), store.read("date_dim", state)
    loc, cond = store.read("location_dim", state), store.read("weather_dim", state)
    hours = dd.select("date_sk", "date_time")
    out = (wf.join(broadcast_if_small(loc.select("location_sk", "city")), "location_sk", "left")
           .join(broadcast_if_small(cond.select("weather_sk", "weather_id")), "weather_sk", "left"))
    for key, name in [("date_sk", "date_time"), ("sunrise_date_sk", "sunrise_time"),
                      ("sunset_date_sk", "sunset_time")]:
        out = out.join(broadcast_if_small(hours.toDF(key, name)), key, "left")
    return out.select("city", "date_time", "sunrise_time", "sunset_time", "weather_id",
                      *[c for c in wf.columns if not c.endswith("_sk")]).distinct()


def star_natural_pollutant_facts(store: StarStore) -> DataFrame:
    """Stored pollutant facts resolved back to natural values."""
    state = store.log.state()
    pf, dd = store.read("pollutants_fact", state), store.read("date_dim", state)
    loc, cond = store.read("location_dim", state), store.read("weather_dim", state)
    # a reading travels once with the set of its conditions, not once for each of them
    readings = (packed(pf.drop("pollutants_sk"), "weather_sk")
                .join(broadcast_if_small(loc.select("location_sk", "city")), "location_sk", "left")
                .join(broadcast_if_small(dd.select("date_sk", "date_time")), "date_sk", "left"))
    return (unpacked(readings, "weather_sk").join(broadcast_if_small(cond.select("weather_sk", "weather_id")), "weather_sk", "left")
            .select("city", "date_time", "weather_id", *[c for c in pf.columns if not c.endswith("_sk")]))
