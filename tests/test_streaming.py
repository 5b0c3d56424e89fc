"""Streams over poll files the tests write: batches, restarts and replays equal one batch run."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starflow.plans.star_jobs import (
    build_star_into,
    star_natural_pollutant_facts,
    star_natural_weather_facts,
)
from starflow.schemas import POLL_SCHEMA
from starflow.session import new_run_dir
from starflow.sources.polls import read_polls
from starflow.sources.store import StarStore
from starflow.streaming import refresh as rs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def staged(spark):
    """The odd poll log split into four files in arrival order."""
    d = data_dir("odd")
    polls = read_polls(spark, os.path.join(d, "polls.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    ordered = polls.withColumn("_q", F.ntile(4).over(Window.orderBy("received_at", "poll_id")))
    for i in range(1, 5):
        ordered.filter(F.col("_q") == i).drop("_q").coalesce(1).write.mode("append").parquet(src)
    return d, src


def test_refresh_stream_equals_batch_build(spark, staged):
    d, src = staged
    root = new_run_dir(spark, "t-stream")
    rs.run_to_end(rs.refresh_star_stream(spark, src, f"{root}/star", f"{root}/ck", max_files_per_trigger=1))
    store = StarStore(spark, f"{root}/star")
    batch = build_star_into(spark, d, new_run_dir(spark, "t-stream-batch"))
    assert_same_rows(star_natural_weather_facts(store), star_natural_weather_facts(batch))
    assert_same_rows(star_natural_pollutant_facts(store), star_natural_pollutant_facts(batch))
    assert store.log.read().filter(F.col("epoch").isNotNull()).count() == 4


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, staged):
    d, src = staged
    root = new_run_dir(spark, "t-restart")
    rs.run_to_end(rs.refresh_star_stream(spark, src, f"{root}/star", f"{root}/ck", max_files_per_trigger=1, stop_after=1))
    store = StarStore(spark, f"{root}/star")
    assert store.log.read().count() == 1
    rs.run_to_end(rs.refresh_star_stream(spark, src, f"{root}/star", f"{root}/ck", max_files_per_trigger=1))
    epochs = [r[0] for r in store.log.read().select("epoch").collect()]
    assert len(epochs) == len(set(epochs)) == 4
    batch = build_star_into(spark, d, new_run_dir(spark, "t-restart-batch"))
    assert_same_rows(star_natural_pollutant_facts(store), star_natural_pollutant_facts(batch))


def test_a_second_stream_on_the_same_star_loses_nothing(spark, staged):
    """Both streams count from epoch 0; the second must not pass for the first."""
    d, src = staged
    root = new_run_dir(spark, "t-two-streams")
    rs.run_to_end(rs.refresh_star_stream(spark, src, f"{root}/star", f"{root}/ck1", max_files_per_trigger=1, stop_after=1))
    rs.run_to_end(rs.refresh_star_stream(spark, src, f"{root}/star", f"{root}/ck2"))
    batch = build_star_into(spark, d, new_run_dir(spark, "t-two-streams-batch"))
    assert_same_rows(star_natural_weather_facts(StarStore(spark, f"{root}/star")), star_natural_weather_facts(batch))


def test_dedup_stream_passes_each_poll_once(spark, staged):
    d, src = staged
    root = new_run_dir(spark, "t-dedup")
    rs.run_to_end(rs.write_dedup_stream(rs.poll_stream(spark, src), f"{root}/out", f"{root}/ck"))
    out = spark.read.schema(POLL_SCHEMA).parquet(f"{root}/out")
    polls = read_polls(spark, os.path.join(d, "polls.parquet"))
    assert out.count() == polls.select("poll_id").distinct().count() == out.select("poll_id").distinct().count()


def test_hourly_aggregate_stream_equals_batch(spark, staged):
    d, src = staged
    root = new_run_dir(spark, "t-agg")
    rs.run_to_end(rs.write_update_log(rs.hourly_city_aqi(rs.poll_stream(spark, src)), f"{root}/u", f"{root}/ck"))
    got = rs.latest_per_group(spark, f"{root}/u", ["city", "hour"], ["polls", "max_aqi", "mean_pm2_5"])
    batch = rs.hourly_city_aqi(read_polls(spark, os.path.join(d, "polls.parquet")))
    assert_same_rows(got, batch, rel=1e-9)


def test_alert_stream_equals_batch(spark, staged):
    d, src = staged
    root = new_run_dir(spark, "t-alert")
    rs.run_to_end(rs.write_update_log(rs.high_aqi_alerts(rs.poll_stream(spark, src)), f"{root}/u", f"{root}/ck"))
    got = rs.latest_per_group(spark, f"{root}/u", ["city", "date"], ["poll_id", "fetched_at", "pm2_5", "candidates"])
    batch = rs.high_aqi_alerts(read_polls(spark, os.path.join(d, "polls.parquet")))
    assert_same_rows(got, batch)
