"""A published daily air-quality summary that is kept current as polls arrive.

Readings are stored by date.  A batch of polls touches the dates it has readings
of, late ones included, and only those dates are read and summarised again.
Each date's rows carry a version; readers take the newest committed version of
every date, so they never find a date missing or half written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.plans.air_quality import city_day_air_quality, readings
from starflow.plans.observations import observations_from_polls
from starflow.plans.star_jobs import polls_path
from starflow.schemas import POLLUTION_MEASURES
from starflow.session import new_run_dir
from starflow.sources.polls import read_polls
from starflow.sources.store import StarStore

SUMMARY_TABLES = {
    "readings": "city string, hour timestamp_ntz, pollution_main_aqi bigint, "
                + ", ".join(f"{c} double" for c in POLLUTION_MEASURES[1:]) + ", date date",
    "touched": "date date, arrived date, version bigint",
    "summary": "city string, date date, is_weekend boolean, readings bigint, mean_pm2_5 double, max_aqi bigint, version bigint",
}


def summary_store(spark: SparkSession, root: str) -> StarStore:
    return StarStore(spark, root, SUMMARY_TABLES)


def refresh_daily_summary(store: StarStore, polls: DataFrame, arrived: dt.date) -> None:
    """Bring the dates that a batch of polls touches up to date.

    ``arrived`` names the batch.  Nothing of it is visible before its commit at
    the end, so a batch that failed is simply run again.  Running a stored batch
    again gives the same summary."""
    state = store.log.state()
    version = 0 if state["batch"] is None else state["batch"] + 1

    def write(table: str, rows: DataFrame, *by: str) -> DataFrame:
        path = f"{store.path(table)}/batch={version}"
        rows.write.mode("overwrite").partitionBy(*by).parquet(path)
        return store.spark.read.schema(SUMMARY_TABLES[table]).parquet(path)

    _, pollution = observations_from_polls(polls, dedup=False)
    fresh = write("readings", readings(pollution).withColumn("date", F.col("hour").cast("date")).repartition("date"), "date")
    touched = write("touched", fresh.select("date").distinct().select(
        "date", F.lit(arrived).alias("arrived"), F.lit(version).cast("bigint").alias("version")).coalesce(1))
    # dates are few, and broadcasting them lets the scan skip the folders of all others
    known = store.read("readings", state).join(F.broadcast(touched.select("date")), "date", "left_semi")
    rows = city_day_air_quality(known.unionByName(fresh).drop("date").distinct())
    write("summary", rows.withColumn("version", F.lit(version).cast("bigint")))
    store.log.commit(version)


def daily_summary(store: StarStore) -> DataFrame:
    """The summary as last published: one row per city and date."""
    state = store.log.state()
    newest = store.read("touched", state).groupBy("date").agg(F.max("version").alias("version"))
    return store.read("summary", state).join(F.broadcast(newest), ["date", "version"], "left_semi").drop("version")


def summary_upkeep(store: StarStore) -> DataFrame:
    """Per date: cities and readings in the summary, the number of batches that
    touched it, and the latest of them."""
    batches = store.read("touched").groupBy("date").agg(
        F.count_distinct("arrived").alias("writes"), F.max("arrived").alias("last_batch"))
    days = daily_summary(store).groupBy("date").agg(F.count(F.lit(1)).alias("cities"), F.sum("readings").alias("readings"))
    return days.join(batches, "date").select("date", "cities", "readings", "writes", "last_batch")


def refresh_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the summary current over monthly batches of arriving polls."""
    store, polls = summary_store(spark, new_run_dir(spark, "daily-summary")), read_polls(spark, polls_path(data_dir))
    month = F.trunc(F.col("received_at").cast("date"), "month")
    for (first,) in polls.select(month).distinct().orderBy(month).collect():
        refresh_daily_summary(store, polls.where(month == F.lit(first)), first)
    return summary_upkeep(store)
