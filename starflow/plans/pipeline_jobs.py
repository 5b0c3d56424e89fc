"""The refresh pipeline: raw history, quarantine, incremental star growth,
CSV staging and publishing, and the stored tables of earlier runs.

Every write goes to a folder under the session's shared work root (or a
folder the caller passes); nothing is overwritten while it is being read,
and published tables change only after their new version is complete.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions import serialize_envelope
from starflow.operators.reshape import wrap_envelope
from starflow.plans import star
from starflow.plans.observations import observation_pair
from starflow.plans.star_jobs import build_star_into, polls_path
from starflow.schemas import LOCATION_DIM, STAR_TABLES
from starflow.session import checkpointed, is_missing, new_run_dir
from starflow.sources.csv_tables import (
    file_lines,
    malformed_lines,
    read_csv_table,
    read_staged_lines,
    read_stored_table,
    read_stored_tables,
    write_csv_table,
)
from starflow.sources.polls import complete_polls, parsed_polls, quarantine, read_polls
from starflow.sources.store import StarStore, publish, read_published

HISTORY_COLUMNS = ["poll_id", "city", "fetched_at", "received_at", "fetch_date",
                   "weather_body", "pollution_body"]
HISTORY_SCHEMA = ("poll_id bigint, city string, fetched_at timestamp_ntz, received_at timestamp_ntz, "
                  "weather_body string, pollution_body string, fetch_date date")
QUARANTINE_DDL = ("poll_id bigint, city string, fetched_at timestamp_ntz, weather_status int, "
                  "pollution_status int, reason string")
SPLIT_AT = _dt.datetime(2024, 4, 1)


# ------------------------------------------------------------- raw history


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A stored Parquet folder, or no rows before its first write.  Any other
    fault is raised: rows taken for missing would be stored twice."""
    try:
        return spark.read.schema(ddl).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], ddl)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The raw history, partitioned by fetch_date (empty before the first write)."""
    return _read_or_empty(spark, path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def fold_history_into_star(spark: SparkSession, history_path: str, store: StarStore) -> None:
    """Grow the star with every stored poll it has not taken in yet.

    The star's folder lists the history files already folded in.  A run that
    stops before the list is written folds its files again, which adds nothing,
    so no stored poll is ever lost or counted twice."""
    folded = f"{store.root}/_folded"
    history = spark.read.schema(HISTORY_SCHEMA).option("basePath", history_path).parquet(history_path)
    rows = history.withColumn("_file", F.col("_metadata.file_path"))
    files = checkpointed(rows.select("_file").distinct()
                         .join(_read_or_empty(spark, folded, "_file string"), "_file", "left_anti"))
    pending = rows.join(files, "_file", "left_semi").select(*HISTORY_COLUMNS)
    # only complete polls are stored, so both feeds answered
    grow_from_polls(store, pending.withColumn("weather_status", F.lit(200)).withColumn("pollution_status", F.lit(200)))
    files.write.mode("append").parquet(folded)


def ingest_poll_log(polls: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Store each complete poll once in the raw history, partitioned by fetch
    date, and each rejected poll once in the quarantine with its reason.

    Only polls whose poll_id is not stored yet are appended; the stored side
    is cut to the fetch dates the input touches, which prunes partitions.
    Returns the newly stored polls (a reliable checkpoint, so they can feed
    the star after the append)."""
    spark = polls.sparkSession
    fresh = complete_polls(polls).withColumn("fetch_date", F.col("fetched_at").cast("date")) \
        .select(*HISTORY_COLUMNS)
    stored = read_history(spark, history_path)
    # a semi join on the partition column lets dynamic partition pruning skip
    # every stored day the input does not touch
    dates = fresh.select("fetch_date").distinct()
    known = stored.join(dates, "fetch_date", "left_semi").select("poll_id")
    new = checkpointed(fresh.join(known, "poll_id", "left_anti"))
    # each task writes few dates, or every task would leave a small file for every date
    new.repartitionByRange("fetch_date", "poll_id").write.mode("append").partitionBy("fetch_date").parquet(history_path)

    bad = quarantine(polls)
    old_bad = _read_or_empty(spark, quarantine_path, QUARANTINE_DDL).select("poll_id")
    bad.join(old_bad, "poll_id", "left_anti").write.mode("append").parquet(quarantine_path)
    return new


def ingest_poll_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each complete poll once in a raw history partitioned by fetch date."""
    root = new_run_dir(spark, "ingest")
    polls = read_polls(spark, polls_path(data_dir))
    ingest_poll_log(polls, f"{root}/raw", f"{root}/quarantine")
    return read_history(spark, f"{root}/raw")


def quarantine_bad_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every distinct poll that cannot be stored, with the first reason,
    to a quarantine table; returns that table."""
    path = new_run_dir(spark, "quarantine")
    quarantine(read_polls(spark, polls_path(data_dir))).write.parquet(path)
    return spark.read.schema(QUARANTINE_DDL).parquet(path)


# -------------------------------------------------------------- archives out


def serialize_poll_envelopes(polls: DataFrame) -> DataFrame:
    """Complete polls in archive form: one document per feed, city and fetch
    day, holding that day's envelopes in (fetched_at, poll_id) order.  A
    group is one city-day, so its size is bounded by the polling rate."""
    c = complete_polls(polls).withColumn("fetch_date", F.col("fetched_at").cast("date"))
    feeds = c.select("city", "fetch_date", "fetched_at", "poll_id", F.inline(F.array(
        F.struct(F.lit("weather").alias("feed"), F.col("weather_body").alias("body")),
        F.struct(F.lit("pollution").alias("feed"), F.col("pollution_body").alias("body")))))
    g = feeds.groupBy("feed", "city", "fetch_date").agg(
        F.sort_array(F.collect_list(F.struct("fetched_at", "poll_id", "body"))).alias("_e"))
    envs = F.transform("_e", lambda e: wrap_envelope(e.getField("fetched_at"), F.parse_json(e.getField("body"))))
    return g.select("feed", "city", "fetch_date", F.size("_e").cast("bigint").alias("envelopes"),
                    serialize_envelope(F.create_map(F.col("city"), envs)).alias("document"))


def serialize_poll_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete polls written in the archive form, per feed, city and day."""
    return serialize_poll_envelopes(read_polls(spark, polls_path(data_dir)))


# ----------------------------------------------------------- stored tables


def prior_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "prior_tables.parquet"))


def _written(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table to its own folder under ``root`` and read it back."""
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")
    return {name: table.sparkSession.read.schema(table.schema).parquet(f"{root}/{name}") for name, table in tables.items()}


def import_stored_tables(prior: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the five CSV tables of an earlier run as typed tables under
    ``root``, and beside them, as ``malformed``, the lines that don't fit."""
    return _written({**read_stored_tables(prior, STAR_TABLES), "malformed": malformed_lines(prior, STAR_TABLES)}, root)


def read_stored_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored tables of an earlier run as typed tables; returns the
    weather facts."""
    return import_stored_tables(prior_tables(spark, data_dir), new_run_dir(spark, "stored"))["weather_fact"]


def load_staged_csv(lines: DataFrame, ddl: str, target: str) -> DataFrame:
    """Load staged lines by position into ``target``; a malformed line raises
    before anything is written, so the target keeps its contents."""
    rows = read_staged_lines(lines, ddl)
    publish(rows, target)
    return read_published(lines.sparkSession, target, ddl)


def load_staged_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored date_dim.csv into a typed target by column position."""
    lines = file_lines(prior_tables(spark, data_dir), "date_dim.csv")
    return load_staged_csv(lines, STAR_TABLES["date_dim"], new_run_dir(spark, "staged") + "/date_dim")


def export_star_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables as headed CSV; returns weather_dim, read back
    with its types."""
    root = new_run_dir(spark, "export")
    return export_star_csv(build_star_into(spark, data_dir, f"{root}/star"), f"{root}/csv")["weather_dim"]


def export_star_csv(store: StarStore, root: str) -> dict[str, DataFrame]:
    """Write each star table as headed CSV under ``root``; returns the tables
    as read back."""
    for table in STAR_TABLES:
        write_csv_table(store.read(table), f"{root}/{table}", single_file=False)
    return {t: read_csv_table(store.spark, f"{root}/{t}", ddl) for t, ddl in STAR_TABLES.items()}


def upsert_stored_dimensions(prior: DataFrame, weather: DataFrame,
                             pollution: DataFrame) -> dict[str, DataFrame]:
    """Grow the stored dimensions of an earlier run with new observations:
    stored rows unchanged, unseen natural keys numbered after the stored maximum."""
    stored = {t: read_stored_table(prior, f"{t}.csv", STAR_TABLES[t])
              for t in ("date_dim", "location_dim", "weather_dim")}
    new = {
        "date_dim": star.new_date_rows(stored["date_dim"], weather, pollution),
        "location_dim": star.new_location_rows(stored["location_dim"], weather),
        "weather_dim": star.new_condition_rows(stored["weather_dim"], weather),
    }
    return {t: stored[t].unionByName(new[t]) for t in stored}


def write_grown_dimensions(prior: DataFrame, polls: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the stored dimensions, grown with ``polls``, under ``root``.  The
    polls are parsed once for all three."""
    parsed = parsed_polls(polls, dedup=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _written(upsert_stored_dimensions(prior, *observation_pair(parsed)), root)
    finally:
        parsed.unpersist()


def upsert_from_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stored dimensions grown with the poll log; returns the locations."""
    polls = read_polls(spark, polls_path(data_dir))
    return write_grown_dimensions(prior_tables(spark, data_dir), polls, new_run_dir(spark, "grown"))["location_dim"]


# ----------------------------------------------------- incremental batches


def _observations(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observations for star growth; copies cannot change it, so no dedup shuffle."""
    return observation_pair(parsed_polls(polls, dedup=False))


def grow_from_polls(store: StarStore, polls: DataFrame, new_measures: bool = False, **kw) -> int | None:
    """Fold a batch of raw polls into the star; the batch is parsed once.  With
    ``new_measures``, fields that the services begin to report are taken too."""
    from starflow.sources.polls import reported_payloads

    schemas = reported_payloads(polls) if new_measures else ()
    parsed = parsed_polls(polls, *schemas, dedup=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w, p = observation_pair(parsed)
        return star.grow_star(store, w, p, both_feeds_checked=True, persist_inputs=False, **kw)
    finally:
        parsed.unpersist()


def incremental_two_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """date_dim after two batches split by fetch time (before/after 2024-04-01)."""
    polls = read_polls(spark, polls_path(data_dir))
    store = StarStore(spark, new_run_dir(spark, "two-batches"))
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    grow_from_polls(store, polls.filter(F.col("fetched_at") < cut))
    grow_from_polls(store, polls.filter(F.col("fetched_at") >= cut))
    return store.read("date_dim")


def replay_append_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs over the same polls, the second in replay mode: the weather
    fact holds every fact twice under new keys."""
    polls = read_polls(spark, polls_path(data_dir))
    store = StarStore(spark, new_run_dir(spark, "replay"))
    grow_from_polls(store, polls)
    grow_from_polls(store, polls, mode="replay")
    return store.read("weather_fact")


def publish_full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish location_dim of the early polls, then of all polls, to one target."""
    polls = read_polls(spark, polls_path(data_dir))
    target = new_run_dir(spark, "published") + "/location_dim"
    early, _ = _observations(polls.filter(F.col("fetched_at") < F.lit(SPLIT_AT).cast("timestamp_ntz")))
    publish(star.build_location_dim(early), target)
    full, _ = _observations(polls)
    publish(star.build_location_dim(full), target)
    return read_published(spark, target, LOCATION_DIM)


# ---------------------------------------------------------- scheduled run


def hourly_run(polls: DataFrame, root: str) -> DataFrame:
    """One scheduled refresh: store new complete polls (quarantining the
    rest), grow the star with all stored polls it lacks, stage every table as headed CSV, then
    publish each table from its staged file.  Publishing starts only after
    all five tables are staged.  Returns rows per published table."""
    spark = polls.sparkSession
    ingest_poll_log(polls, f"{root}/raw", f"{root}/quarantine")
    store = StarStore(spark, f"{root}/star")
    fold_history_into_star(spark, f"{root}/raw", store)
    staged = {}
    for table in STAR_TABLES:
        path = f"{root}/staging/{table}"
        write_csv_table(store.read(table), path, single_file=False)
        staged[table] = path
    for table, path in staged.items():
        publish(read_csv_table(spark, path, STAR_TABLES[table]), f"{root}/published/{table}")
    parts = [read_published(spark, f"{root}/published/{t}", STAR_TABLES[t]).select(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        for t in STAR_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hourly_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled refresh end to end over the poll log as it stands."""
    return hourly_run(read_polls(spark, polls_path(data_dir)), new_run_dir(spark, "hourly"))
