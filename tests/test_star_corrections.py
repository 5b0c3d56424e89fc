"""Corrections of a stored star and upkeep of the daily summary; all polls are made up."""

import datetime as dt

import pytest

from starflow.plans import daily_summary as ds
from starflow.plans.air_quality import city_day_air_quality, readings
from starflow.plans.observations import observations_from_polls
from starflow.plans.pipeline_jobs import grow_from_polls
from starflow.plans.star_jobs import star_natural_pollutant_facts, star_natural_weather_facts
from starflow.schemas import POLL_SCHEMA, STAR_TABLES, SURROGATE_KEYS
from starflow.session import new_run_dir
from starflow.sources.store import StarStore
from tests.compare import assert_same_rows, rows_of
from tests.fixtures import D, golden_polls, poll, pollution_body, weather_body


def made_up(number, city, day, hour, condition, pm25, received_at=None):
    at = D(day, hour, 5)
    return poll(number, city, at, weather_body(at, D(day, 6), D(day, 18), condition, "01d", 280.0 + hour),
                pollution_body(at, pm25), received_at=received_at)


@pytest.fixture(scope="module")
def polls(spark):
    rows = golden_polls() + [
        made_up(10, " ALPHA", 2, 0, 800, 21.0), made_up(11, "Alpha ", 4, 9, 600, 22.0),
        made_up(12, " ALPHA", 4, 9, 600, 22.0),  # the same reading under another name
        made_up(13, "beta", 5, 9, 701, 30.0), made_up(14, "beta", 6, 9, 800, 31.0), made_up(15, "gamma", 5, 1, 800, 5.0),
        (*made_up(16, "beta", 6, 9, 800, 31.0)[:2], D(5, 9, 6), *made_up(16, "beta", 6, 9, 800, 31.0)[3:]),
    ]
    return spark.createDataFrame(rows, POLL_SCHEMA).cache()


def built(spark, polls):
    store = StarStore(spark, new_run_dir(spark, "t-corrected"))
    grow_from_polls(store, polls)
    return store


def assert_same_facts(store, other):
    assert_same_rows(star_natural_weather_facts(store), star_natural_weather_facts(other))
    assert_same_rows(star_natural_pollutant_facts(store), star_natural_pollutant_facts(other))
    for table, sk in SURROGATE_KEYS.items():
        if table.endswith("_fact"):
            rows = store.read(table)
            assert rows.count() == other.read(table).count() == rows.select(sk).distinct().count(), table


def contents(store):
    return {t: rows_of(store.read(t)) for t in STAR_TABLES}


def test_summary_rewrites_touched_dates_only(spark, polls):
    late = made_up(30, "beta", 2, 7, 800, 50.0, received_at=dt.datetime(2024, 4, 2))
    later = made_up(31, "beta", 9, 7, 800, 51.0, received_at=dt.datetime(2024, 4, 3))
    second = spark.createDataFrame([late, later], POLL_SCHEMA)
    store = ds.summary_store(spark, new_run_dir(spark, "t-summary"))
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    ds.refresh_daily_summary(store, polls, march)
    first = rows_of(ds.daily_summary(store))
    # a batch that stopped before its commit leaves nothing that readers see
    store.read("summary").limit(1).write.parquet(f"{store.path('summary')}/batch=1")
    assert rows_of(ds.daily_summary(store)) == first
    ds.refresh_daily_summary(store, second, april)
    expected = city_day_air_quality(readings(observations_from_polls(polls.unionByName(second))[1]))
    assert_same_rows(ds.daily_summary(store).select(*expected.columns), expected)
    upkeep = {r["date"].day: (r["writes"], r["last_batch"]) for r in ds.summary_upkeep(store).collect()}
    assert upkeep[2] == (2, april) and upkeep[9] == (1, april)
    assert all(upkeep[day] == (1, march) for day in upkeep if day not in (2, 9))
    written = store.spark.read.parquet(f"{store.path('summary')}/batch=1").select("date").distinct().collect()
    assert {r["date"].day for r in written} == {2, 9}
    ds.refresh_daily_summary(store, second, april)
    assert_same_rows(ds.daily_summary(store).select(*expected.columns), expected)
    assert {r["date"].day: (r["writes"], r["last_batch"]) for r in ds.summary_upkeep(store).collect()} == upkeep
