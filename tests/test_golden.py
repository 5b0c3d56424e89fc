"""A three-poll fixture with exact keys, one edge case per decision, and time-zone invariance."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starflow.plans import star
from starflow.plans.star_jobs import load_observations, star_natural_pollutant_facts
from starflow.session import new_run_dir
from starflow.sources.store import StarStore
from tests import fixtures as fx


def _dir(spark, rows):
    d = tempfile.mkdtemp(prefix="golden-")
    fx.write_polls(spark, rows, os.path.join(d, "polls.parquet"))
    return d


@pytest.fixture(scope="module")
def golden(spark):
    d = _dir(spark, fx.golden_polls())
    w, p = load_observations(spark, d)
    store = StarStore(spark, new_run_dir(spark, "golden"))
    star.grow_star(store, w, p, both_feeds_checked=True)
    return d, store


def test_date_dim_keys_in_first_seen_order(golden):
    _, store = golden
    rows = store.read("date_dim").orderBy("date_sk").select("date_time", "is_weekend").collect()
    hours = [(r[0].day, r[0].hour) for r in rows]
    # role by role (pollution time, dt, sunrise, sunset), then by (fetched_at, poll_id):
    # poll 1 (03-01 23:05), poll 3 (03-01 23:06), poll 2 (03-02 00:05)
    assert hours == [(1, 23), (2, 0), (1, 22), (1, 6), (1, 10), (2, 6), (1, 17), (2, 17)]
    assert [i for i, r in enumerate(rows) if r[1]] == [1, 5, 7]


def test_location_and_condition_keys(golden):
    _, store = golden
    assert [tuple(r) for r in store.read("location_dim").orderBy("location_sk")
            .select("city", "location_sk").collect()] == [("alpha", 0), ("beta", 1)]
    cond = [tuple(r) for r in store.read("weather_dim").orderBy("weather_sk")
            .select("weather_id", "weather_icon").collect()]
    assert cond == [(800, "01n"), (501, "10n")]


def test_weather_fact_rows(golden):
    _, store = golden
    got = sorted(tuple(r) for r in store.read("weather_fact").select(
        "weather_sk", "location_sk", "date_sk", "sunrise_date_sk", "sunset_date_sk", "main_temp").collect())
    assert got == sorted([(0, 0, 2, 3, 6, 280.5), (1, 0, 1, 5, 7, 279.0), (0, 1, 0, 4, 0, 295.25)])


def test_pollutant_pairings(spark, golden):
    d, store = golden
    city = sorted(tuple(r) for r in store.read("pollutants_fact").select(
        "location_sk", "weather_sk", "date_sk", "pollution_components_pm2_5").collect())
    asof_only = [(0, 0, 0, 10.0), (0, 1, 1, 20.0), (1, 0, 0, 40.0)]
    assert city == sorted(asof_only + [(0, 1, 0, 10.0), (0, 0, 1, 20.0)])
    w, p = load_observations(spark, d)
    dims = star.build_dimensions(w, p)
    asof = sorted(tuple(r) for r in star.build_pollutants_fact(w, p, dims, "asof").select(
        "location_sk", "weather_sk", "date_sk", "pollution_components_pm2_5").collect())
    assert asof == sorted(asof_only)


def test_rerun_new_only_and_replay(spark):
    d = _dir(spark, fx.golden_polls())
    w, p = load_observations(spark, d)
    store = StarStore(spark, new_run_dir(spark, "golden-rerun"))
    star.grow_star(store, w, p, both_feeds_checked=True)
    star.grow_star(store, w, p, both_feeds_checked=True)
    assert store.read("weather_fact").count() == 3 and store.read("pollutants_fact").count() == 5
    star.grow_star(store, w, p, mode="replay", both_feeds_checked=True)
    assert store.read("weather_fact").count() == 6 and store.read("pollutants_fact").count() == 10


def test_edge_cases(spark):
    rows = fx.golden_polls() + [
        # failed status: neither payload stored
        fx.poll(10, "gamma", fx.D(3, 1), fx.weather_body(fx.D(3, 1), None, None, 800, "01d", 270.0),
                fx.pollution_body(fx.D(3, 1), 5.0), ps=500),
        # empty weather array: null weather_id matched to the null dimension row
        fx.poll(11, "alpha", fx.D(3, 2), fx.weather_body(fx.D(3, 2), None, None, 800, "01d", 271.0)
                .replace('"weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}]',
                         '"weather": []'),
                fx.pollution_body(None, 6.0)),
        # empty list: no pollutant fact; missing sunrise: null role key; two conditions: first used
        fx.poll(12, "alpha", fx.D(3, 3), fx.weather_body(fx.D(3, 3), None, fx.D(3, 18), 741, "50d", 272.0,
                                                       extra_conditions=({"id": 500, "main": "Rain",
                                                                          "description": "x", "icon": "10d"},),
                                                       visibility=None),
                fx.pollution_body(None, 0.0, empty=True)),
        # truncated body (made-up corruption): not complete
        fx.poll(13, "alpha", fx.D(3, 4), '{"coord": {"lon": 1', fx.pollution_body(fx.D(3, 4), 7.0)),
        # redelivered copy of poll 1
        fx.golden_polls()[0],
    ]
    d = _dir(spark, rows)
    w, p = load_observations(spark, d)
    store = StarStore(spark, new_run_dir(spark, "golden-edges"))
    star.grow_star(store, w, p, both_feeds_checked=True)
    cities = {r[0] for r in store.read("location_dim").select("city").collect()}
    assert "gamma" not in cities
    wd = store.read("weather_dim")
    assert wd.filter(F.col("weather_id").isNull()).count() == 1
    assert wd.filter(F.col("weather_id") == 500).count() == 0
    wf = store.read("weather_fact")
    null_sk = wd.filter(F.col("weather_id").isNull()).first()["weather_sk"]
    assert wf.filter(F.col("weather_sk") == null_sk).count() == 1
    assert wf.filter(F.col("sunrise_date_sk").isNull()).count() == 2
    assert wf.filter(F.col("visibility").isNull()).count() == 1
    nat = star_natural_pollutant_facts(store)
    assert nat.filter(F.col("pollution_components_pm2_5") == 0.0).count() == 0
    assert nat.filter(F.col("pollution_components_pm2_5") == 7.0).count() == 0
    # a rerun adds nothing, the null-visibility fact included
    before = store.read("weather_fact").count()
    star.grow_star(store, w, p, both_feeds_checked=True)
    assert store.read("weather_fact").count() == before


def test_same_dimensions_under_another_session_zone(spark):
    d = _dir(spark, fx.golden_polls())
    w, p = load_observations(spark, d)
    utc = sorted(tuple(r) for r in star.build_date_dim(w, p).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        w, p = load_observations(spark, d)
        ny = sorted(tuple(r) for r in star.build_date_dim(w, p).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ny == utc


def test_same_keys_under_another_partition_count(spark):
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    w, p = load_observations(spark, d, dedup=False)
    base = sorted(tuple(r) for r in star.build_date_dim(w, p).collect())
    loc = sorted(tuple(r) for r in star.build_location_dim(w).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        w, p = load_observations(spark, d, dedup=False)
        assert sorted(tuple(r) for r in star.build_date_dim(w, p).collect()) == base
        assert sorted(tuple(r) for r in star.build_location_dim(w).collect()) == loc
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rerun_keeps_facts_without_a_reading_time_once(spark):
    rows = fx.golden_polls() + [
        fx.poll(20, "alpha", fx.D(4, 1), fx.weather_body(None, None, None, 800, "01d", 290.0),
                fx.pollution_body(fx.D(4, 1), 9.0)),
    ]
    d = _dir(spark, rows)
    w, p = load_observations(spark, d)
    store = StarStore(spark, new_run_dir(spark, "golden-null-dt"))
    star.grow_star(store, w, p, both_feeds_checked=True)
    n = store.read("weather_fact").count()
    assert store.read("weather_fact").filter(F.col("date_sk").isNull()).count() == 1
    star.grow_star(store, w, p, both_feeds_checked=True)
    assert store.read("weather_fact").count() == n
