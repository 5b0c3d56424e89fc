"""Jobs over archive documents, the form in which earlier runs kept their answers.

The star can be built from archives as from the poll log: envelopes take the
place of complete polls and their position (saved_at, doc_id, city_ord, pos)
the place of (fetched_at, poll_id) as first-seen order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions import canonical_json, parse_payload
from starflow.operators.reshape import project
from starflow.plans import star
from starflow.plans.observations import pollution_rows, weather_rows
from starflow.plans.pipeline_jobs import ingest_poll_log, read_history
from starflow.schemas import POLLUTION_PAYLOAD, WEATHER_PAYLOAD
from starflow.session import checkpointed, new_run_dir
from starflow.sources.archives import (
    ARCHIVE_ORDER,
    corrupt_archive_report,
    distinct_envelopes,
    paired_envelopes,
    read_archives,
)
from starflow.sources.store import StarStore


def load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    from starflow.sources.polls import spread

    return spread(spark.read.parquet(os.path.join(data_dir, "archives.parquet")))


def archive_weather_rows(envelopes: DataFrame) -> DataFrame:
    """Distinct weather envelopes flattened like weather observations."""
    d = distinct_envelopes(envelopes.filter(F.col("feed") == "weather"))
    parsed = d.withColumn("w", parse_payload("data", WEATHER_PAYLOAD))
    return weather_rows(parsed, ["city", "envelope_ts", "first_doc_id", *ARCHIVE_ORDER])


def archive_pollution_rows(envelopes: DataFrame) -> DataFrame:
    """Distinct pollution envelopes flattened like pollution observations."""
    d = distinct_envelopes(envelopes.filter(F.col("feed") == "pollution"))
    parsed = d.withColumn("p", parse_payload("data", POLLUTION_PAYLOAD))
    return pollution_rows(parsed, ["city", "envelope_ts", "first_doc_id", *ARCHIVE_ORDER])


def archive_feed_divergence(envelopes: DataFrame) -> DataFrame:
    """(city, envelope_ts) pairs held by exactly one feed's readable archives."""
    keys = envelopes.select("city", "envelope_ts", "feed").distinct()
    g = keys.groupBy("city", "envelope_ts").agg(F.count(F.lit(1)).alias("_n"),
                                                F.first("feed").alias("present_feed"))
    return g.filter(F.col("_n") == 1).select("city", "envelope_ts", "present_feed")


def archive_envelope_dedup(envelopes: DataFrame) -> DataFrame:
    """Per feed and city: envelopes read, distinct envelopes, repeats and documents."""
    per_identity = envelopes.groupBy("feed", "city", "envelope_ts", canonical_json("data").alias("data")).agg(
        F.count(F.lit(1)).alias("_n"))
    ident = per_identity.groupBy("feed", "city").agg(
        F.sum("_n").alias("envelopes"), F.count(F.lit(1)).alias("distinct_envelopes"))
    docs = envelopes.select("feed", "city", "doc_id").distinct().groupBy("feed", "city").agg(
        F.count(F.lit(1)).alias("documents"))
    return ident.join(docs, ["feed", "city"]).select(
        "feed", "city", "envelopes", "distinct_envelopes",
        (F.col("envelopes") - F.col("distinct_envelopes")).alias("repeated"), "documents")


def archive_location_dim(envelopes: DataFrame) -> DataFrame:
    """Location dimension from archive weather envelopes in document order,
    for cities that also have a pollution envelope."""
    w = envelopes.filter(F.col("feed") == "weather").withColumn(
        "w", parse_payload("data", WEATHER_PAYLOAD))
    rows = weather_rows(w, ["city", *ARCHIVE_ORDER])
    polluted = envelopes.filter(F.col("feed") == "pollution").select("city").distinct()
    return star.build_location_dim(rows.join(polluted, "city", "left_semi"), ARCHIVE_ORDER)


def build_star_from_archives(spark: SparkSession, archives: DataFrame, root: str) -> StarStore:
    """Report corrupt documents under ``root/corrupt_documents`` and grow the
    star under ``root`` from the readable envelopes, city pairing."""
    corrupt_archive_report(archives).write.mode("overwrite").parquet(f"{root}/corrupt_documents")
    env = read_archives(archives)
    store = StarStore(spark, root)
    star.grow_star(store, archive_weather_rows(env), archive_pollution_rows(env),
                   order=ARCHIVE_ORDER, pairing="city")
    return store


def archives_to_raw_log(archives: DataFrame, root: str) -> DataFrame:
    """Carry the polls that archive documents hold over into the raw history
    under ``root``, each once, however often it is run.

    Reports lie beside it: ``unpaired`` has the envelopes without a partner or
    a readable time, ``corrupt_documents`` the documents that can't be read.
    Returns the history's polls as city, fetched_at, pollution_ts,
    weather_data, pollution_data."""
    corrupt_archive_report(archives).write.mode("overwrite").parquet(f"{root}/corrupt_documents")
    paired = checkpointed(paired_envelopes(read_archives(archives)))
    paired.where("pollution_ts IS NULL").select("feed", "city", "envelope_ts", "doc_id").write.mode("overwrite").parquet(f"{root}/unpaired")
    polls = paired.where("pollution_ts IS NOT NULL").select(
        F.xxhash64("city", "envelope_ts").alias("poll_id"), "city", F.col("envelope_ts").alias("fetched_at"),
        F.col("pollution_ts").alias("received_at"), F.lit(200).alias("weather_status"), F.col("data").alias("weather_body"),
        F.lit(200).alias("pollution_status"), F.col("pollution_data").alias("pollution_body"))
    ingest_poll_log(polls, f"{root}/raw", f"{root}/quarantine")
    return project(read_history(archives.sparkSession, f"{root}/raw"), {
        "city": "city", "fetched_at": "fetched_at", "received_at": "pollution_ts", "weather_body": "weather_data",
        "pollution_body": "pollution_data"})


# ----------------------------------------------------------------------- jobs


def archives_to_raw_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history kept in archive documents as polls of the raw log."""
    return archives_to_raw_log(load_archives(spark, data_dir), new_run_dir(spark, "from-archives"))


def read_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and envelope of the readable archive documents; the
    others are reported in a table of their own."""
    archives = load_archives(spark, data_dir)
    corrupt_archive_report(archives).write.parquet(new_run_dir(spark, "corrupt-documents"))
    return read_archives(archives).drop("saved_at")


def corrupt_archive_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive documents that cannot be read."""
    return corrupt_archive_report(load_archives(spark, data_dir))


def archive_feed_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes held by only one feed's archives."""
    return archive_feed_divergence(read_archives(load_archives(spark, data_dir)))


def archive_envelope_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive envelopes read and repeated, per feed and city."""
    return archive_envelope_dedup(read_archives(load_archives(spark, data_dir)))


def archive_weather_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather rows, once per distinct archive envelope."""
    rows = archive_weather_rows(read_archives(load_archives(spark, data_dir)))
    return rows.drop(*ARCHIVE_ORDER)


def archive_location_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension built from archive documents."""
    return archive_location_dim(read_archives(load_archives(spark, data_dir)))


def build_star_from_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five star tables from the archive documents."""
    store = build_star_from_archives(spark, load_archives(spark, data_dir),
                                     new_run_dir(spark, "archive-star"))
    return star.table_counts(store)
