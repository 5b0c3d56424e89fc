"""Approximate queries within their stated error, and the models against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.functions import floor_hour
from starflow.plans import air_quality as aq
from starflow.plans import flatten as fl
from starflow.plans import models as ml
from starflow.plans import reports as rp
from starflow.plans.star_jobs import load_observations, load_parsed
from starflow.sources.polls import read_polls
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def obs(spark):
    d = data_dir("sf0.01")
    w, p = load_observations(spark, d)
    return d, w, p


def test_distinct_hours_within_two_percent(spark, obs):
    d, _, _ = obs
    parsed = load_parsed(spark, d)
    exact = {r[0]: r[1] for r in parsed.select("city", floor_hour("fetched_at").alias("h")).distinct()
             .groupBy("city").count().collect()}
    got = rp.approx_distinct_hours_per_city(parsed).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["city"]]
        if e <= 100:
            assert r["approx_hours"] == e
        else:
            assert abs(r["approx_hours"] - e) <= round(0.02 * e)


def test_percentiles_within_one_percent(obs):
    _, _, p = obs
    rd = aq.readings(p)
    vals = {}
    for r in rd.filter(F.col(aq.PM25).isNotNull()).select("city", aq.PM25).collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in rp.approx_pm25_percentiles(rd).collect():
        v = sorted(vals[r["city"]])
        assert r["readings"] == len(v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = v[max(0, math.ceil(q * len(v)) - 1)]
            assert abs(r[name] - exact) <= 0.01 * abs(exact) + 1e-9, (r["city"], name, r[name], exact)


def test_top_conditions_exact_counts(obs):
    _, w, _ = obs
    counts = {}
    for r in w.select("city", "weather_id").collect():
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    for r in rp.top_conditions(w, 3).collect():
        assert counts[(r["city"], r["weather_id"])] == r["approx_polls"]
        assert 1 <= r["position"] <= 3


def test_regression_equals_numpy_least_squares(spark, obs):
    _, w, p = obs
    ex = ml.next_hour_examples(aq.readings(p), w).collect()
    x = np.array([[1.0, r["x1"], r["x2"]] for r in ex])
    y = np.array([r["y"] for r in ex])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r for r in ml.pm25_next_hour_regression(spark, aq.readings(p), w).collect()}
    for term, b in zip(ml.TERMS, want):
        assert got[term]["examples"] == len(ex)
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-9)


def test_regression_collinear_gives_null(spark):
    ex = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 7.0)], "x1 double, x2 double, y double")
    beta, n = ml.least_squares(ex)
    assert beta == [None, None, None] and n == 3


def test_classifier_beats_chance_on_held_out_polls(obs):
    _, w, p = obs
    scored = ml.aqi_classifier(w, p)
    n = scored.count()
    held = ml.classifier_frame(w, p).filter("held_out").count()
    assert n == held > 0
    acc = scored.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    assert acc > 0.2
    assert scored.filter(~F.col("predicted_aqi").between(1, 5)).count() == 0


def test_clusters_assign_every_city(obs):
    _, _, p = obs
    rd = aq.readings(p)
    out = ml.city_pollution_clusters(rd, k=3)
    cities = aq.hourly_pm25(rd).select("city").distinct().count()
    assert out.count() == cities
    assert out.select("cluster").distinct().count() <= 3
    assert out.filter(F.col("distance") < 0).count() == 0


def test_flatten_all_fields_agrees_with_observations(spark, obs):
    d, w, _ = obs
    flat = fl.flatten_weather_all_fields(read_polls(spark, d + "/polls.parquet"))
    assert flat.columns[:3] == ["poll_id", "coord_lon", "coord_lat"]
    for c in ["wind_speed", "wind_deg", "clouds_all", "rain_1h", "id", "name", "cod"]:
        assert c in flat.columns
    j = flat.select("poll_id", F.get("weather", 0).getField("id").alias("wid"), "main_temp").join(
        w.select("poll_id", "weather_id", F.col("main_temp").alias("t")), "poll_id")
    assert j.count() == w.count()
    assert j.filter(~F.col("wid").eqNullSafe(F.col("weather_id")) | ~F.col("main_temp").eqNullSafe(F.col("t"))).count() == 0


def test_extra_field_adds_a_column(spark):
    from starflow.schemas import POLL_SCHEMA
    # an invented body carrying a field the service does not document
    body = '{"coord": {"lon": 1.0, "lat": 2.0}, "weather": [], "dt": 5, "snow": {"1h": 0.5}, "extra_flag": true}'
    polls = spark.createDataFrame([(1, "c", None, None, 200, body, 200, '{"list": []}')], POLL_SCHEMA)
    flat = fl.flatten_weather_all_fields(polls)
    assert "snow_1h" in flat.columns and "extra_flag" in flat.columns and "main_temp" in flat.columns
    assert flat.first()["snow_1h"] == 0.5


def test_daily_trend_equals_numpy_fit(obs):
    _, _, p = obs
    rd = aq.readings(p)
    days = {}
    for r in aq.city_day_air_quality(rd).filter(F.col("mean_pm2_5").isNotNull()).collect():
        days.setdefault(r["city"], []).append((r["date"], r["mean_pm2_5"]))
    got = {r["city"]: r for r in aq.pm25_daily_trend(rd).collect()}
    assert set(got) == set(days)
    for city, pts in days.items():
        d0 = min(d for d, _ in pts)
        t = np.array([(d - d0).days for d, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        assert got[city]["days"] == len(pts)
        if len(set(t)) < 2:
            assert got[city]["slope_per_day"] is None
            continue
        slope, intercept = np.polyfit(t, y, 1)
        assert math.isclose(got[city]["slope_per_day"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[city]["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)
