"""Jobs that begin with the location list: poll the services, keep the answers,
and grow a star from them run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans.geo_jobs import DEFAULT_SERVICE_BASE, geocoded
from starflow.plans.pipeline_jobs import grow_from_polls, ingest_poll_log, read_history
from starflow.plans.star_jobs import star_natural_weather_facts
from starflow.session import checkpointed, new_run_dir, read_table
from starflow.sources.geocode import geocode_locations
from starflow.sources.polling import Transport, fetch_polls, replay_polls
from starflow.sources.store import StarStore


def as_polls(answers: DataFrame) -> DataFrame:
    """Answers of both feeds as rows of the poll log.  A poll is known by its
    place and time, so answers stored twice are one poll."""
    return answers.withColumns({"poll_id": F.xxhash64("place_id", "fetched_at"), "received_at": F.col("fetched_at")})


def fetch_and_archive(places: DataFrame, replies: DataFrame, base: str, transport: Transport,
                      history_path: str, quarantine_path: str, partitions: int = 1,
                      pause_s: float = 0.2) -> DataFrame:
    """Geocode the location list from recorded replies, poll both services
    for every resolved place through ``transport``, and store the polls
    where both answer 200 with JSON bodies in the raw history (the rest go
    to the quarantine).  Returns the newly stored polls."""
    answers = fetch_polls(geocode_locations(places, replies), base, transport, partitions, pause_s)
    return ingest_poll_log(checkpointed(as_polls(answers)), history_path, quarantine_path)


def replayed_polls(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The recorded runs polled again, stored under ``root`` run by run."""
    polls = as_polls(replay_polls(geocoded(spark, data_dir), read_table(spark, data_dir, "feed_replies"), DEFAULT_SERVICE_BASE))
    polls.write.partitionBy("run_at").parquet(root)
    return spark.read.schema(polls.schema).parquet(root)


def fetch_and_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded runs over the location list, kept in a raw history where
    both services answered."""
    root = new_run_dir(spark, "fetched")
    ingest_poll_log(replayed_polls(spark, data_dir, f"{root}/answers"), f"{root}/raw", f"{root}/quarantine")
    return read_history(spark, f"{root}/raw")


def grow_run_by_run(store: StarStore, polls: DataFrame) -> None:
    """Fold polls into the star one run (``run_at``) at a time, oldest first,
    with every measure the services report by then."""
    for (run,) in polls.select("run_at").distinct().orderBy("run_at").collect():
        grow_from_polls(store, polls.where(F.col("run_at") == F.lit(run)), new_measures=True)


def star_with_new_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather facts by natural values after all recorded runs, with a column for
    each measure that was ever reported, the dew point in any case."""
    root = new_run_dir(spark, "measures")
    store = StarStore(spark, f"{root}/star")
    grow_run_by_run(store, replayed_polls(spark, data_dir, f"{root}/answers"))
    facts = star_natural_weather_facts(store)
    if "main_dew_point" not in facts.columns:
        facts = facts.withColumn("main_dew_point", F.lit(None).cast("double"))
    return facts.select(*[c for c in facts.columns if c != "visibility"], "visibility")
