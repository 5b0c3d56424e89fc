"""Polling through an injected in-process transport: no network, no server."""

import json
import os

from pyspark.sql import functions as F

from starflow.plans import live_jobs
from starflow.plans.geo_jobs import DEFAULT_SERVICE_BASE
from starflow.plans.star_jobs import star_natural_weather_facts
from starflow.session import new_run_dir
from starflow.sources import polling
from starflow.sources.geocode import geocode_ambiguity_report, geocode_locations, request_urls
from starflow.sources.store import StarStore
from tests.conftest import data_dir
from tests.fixtures import D, pollution_body, weather_body


class FakeTransport:
    """Answers every request with invented bodies; fails for chosen latitudes."""

    def __init__(self, fail_lat=None, raise_lat=None):
        self.fail_lat, self.raise_lat = fail_lat, raise_lat

    def __call__(self, url):
        lat = url.split("lat=")[1].split("&")[0]
        if lat == self.raise_lat:
            raise TimeoutError("no answer")
        if "air_pollution" in url:
            if lat == self.fail_lat:
                return 500, json.dumps({"cod": 500, "message": "server error"})
            return 200, pollution_body(D(1, 1), 12.5)
        return 200, weather_body(D(1, 1), D(1, 6), D(1, 18), 800, "01d", 280.0)


def test_fetch_and_archive_isolates_failures(spark):
    d = data_dir("sf0.001")
    places = spark.read.parquet(os.path.join(d, "places.parquet"))
    replies = spark.read.parquet(os.path.join(d, "geo_replies.parquet"))
    geo = geocode_locations(places, replies).filter("resolved").orderBy("place_id").collect()
    fail_lat = repr(geo[0]["lat"])
    raise_lat = repr(geo[1]["lat"])
    root = new_run_dir(spark, "t-fetch")
    stored = live_jobs.fetch_and_archive(places, replies, DEFAULT_SERVICE_BASE,
                                  FakeTransport(fail_lat, raise_lat), f"{root}/raw", f"{root}/q",
                                  partitions=2, pause_s=0.0)
    resolved = geocode_locations(places, replies).filter("resolved").count()
    lats = {r["lat"] for r in geo if repr(r["lat"]) in (fail_lat, raise_lat)}
    bad = sum(1 for r in geo if r["lat"] in lats)
    assert stored.count() == resolved - bad
    q = spark.read.parquet(f"{root}/q")
    assert {r["reason"] for r in q.collect()} == {"weather_no_answer", "pollution_status"}


def test_unresolved_places_are_not_polled(spark):
    d = data_dir("odd")
    places = spark.read.parquet(os.path.join(d, "places.parquet"))
    replies = spark.read.parquet(os.path.join(d, "geo_replies.parquet"))
    g = geocode_locations(places, replies)
    assert g.count() == places.count()
    u = request_urls(g, DEFAULT_SERVICE_BASE).join(g.select("place_id", "resolved"), "place_id")
    assert u.filter(~F.col("resolved") & F.col("weather_url").isNotNull()).count() == 0
    assert u.filter(F.col("geocode_url").contains("appid")).count() == 0
    amb = geocode_ambiguity_report(places, replies)
    assert amb.filter(F.col("matches") < 2).count() == 0


def test_geocode_with_transport_keeps_unmatched_rows(spark):
    from starflow.sources.geocode import geocode_with_transport

    def transport(url):
        # invented geocoder answers: one match, no match, and a failure
        if "q=alpha" in url:
            return 200, json.dumps([{"name": "alpha", "lat": 1.5, "lon": 2.5, "country": "XX"},
                                    {"name": "alpha", "lat": 9.0, "lon": 9.0, "country": "YY"}])
        if "q=beta" in url:
            return 200, "[]"
        raise ConnectionError("unreachable")

    names = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "city string")
    out = {r["city"]: r for r in geocode_with_transport(names, DEFAULT_SERVICE_BASE, transport,
                                                        pause_s=0.0).collect()}
    assert (out["alpha"]["lat"], out["alpha"]["lon"], out["alpha"]["matches"]) == (1.5, 2.5, 2)
    assert out["beta"]["lat"] is None and out["beta"]["matches"] == 0
    assert out["gamma"]["status"] is None and out["gamma"]["lat"] is None


class OneFeed:
    """Refuses to answer for any feed but one."""

    def __init__(self, path):
        self.path = path

    def __call__(self, url):
        assert self.path in url
        return 200, "{}"


def test_each_feed_sends_only_its_own_request(spark):
    place = spark.createDataFrame([(1, "alpha", 1.5, 2.5, True)], "place_id long, name string, lat double, lon double, resolved boolean")
    weather = polling.fetch_weather(place, DEFAULT_SERVICE_BASE, OneFeed("/weather"), pause_s=0.0).first()
    pollution = polling.fetch_pollution(place, DEFAULT_SERVICE_BASE, OneFeed("/air_pollution"), pause_s=0.0).first()
    assert (weather["city"], weather["weather_status"], pollution["pollution_status"]) == ("alpha", 200, 200)


def test_refused_requests_are_sent_again():
    def answers(*statuses):
        return polling.replay({"u": [{"status": s, "body": str(i)} for i, s in enumerate(statuses)]})

    assert polling.ask(answers(429, 429, 200, 500), "u") == (200, "2")
    assert polling.ask(answers(429), "u") == (429, "0")
    assert polling.ask(answers(500, 200), "u") == (500, "0")
    assert polling.ask(answers(*[429] * 9), "u") == (429, "3")
    assert polling.ask(answers(), "u") == (None, None)


def recorded(run, feed, lat, *answers):
    """Recorded answers made up for the test, seconds apart."""
    return [(feed, lat, 2.5, D(1, run), D(1, run, 1).replace(second=i + (feed == "pollution") * 30), i, status, body)
            for i, (status, body) in enumerate(answers)]


def test_replay_and_measures_by_name(spark):
    """Three runs over two places; from the second run on there is a dew point,
    and one answer comes only after a refusal."""
    def weather(run, lat):
        body = json.loads(weather_body(D(1, 5), D(1, 6), D(1, 18), 800, "01d", 280.0 + lat))
        return json.dumps({**body, "main": {**body["main"], **({"dew_point": 270.5} if run > 1 and lat == 1.5 else {})}})

    air = pollution_body(D(1, 5), 12.5)
    rows = [*recorded(1, "weather", 1.5, (200, weather(1, 1.5))), *recorded(1, "pollution", 1.5, (200, air)),
            *recorded(1, "weather", 3.5, (200, weather(1, 3.5))), *recorded(1, "pollution", 3.5, (500, "sorry")),
            *recorded(2, "weather", 1.5, (429, "later"), (200, weather(2, 1.5))), *recorded(2, "pollution", 1.5, (200, air)),
            *recorded(2, "weather", 3.5, (200, weather(2, 3.5))), *recorded(2, "pollution", 3.5, (200, air)),
            *recorded(3, "weather", 3.5, (200, weather(3, 3.5))), *recorded(3, "pollution", 3.5, (200, air))]
    replies = spark.createDataFrame(rows, "feed string, lat double, lon double, run_at timestamp_ntz, requested_at timestamp_ntz, "
                                          "reply_id long, status int, body string")
    places = spark.createDataFrame([(1, "alpha", 1.5, 2.5, True), (2, "beta", 3.5, 2.5, True), (3, "gamma", None, None, False)],
                                   "place_id long, name string, lat double, lon double, resolved boolean")
    polls = live_jobs.as_polls(polling.replay_polls(places, replies, DEFAULT_SERVICE_BASE)).cache()
    assert polls.count() == 5 and polls.where("weather_status = 200 AND pollution_status = 200").count() == 4
    store = StarStore(spark, new_run_dir(spark, "t-measures"))
    live_jobs.grow_run_by_run(store, polls)
    facts = {(r["city"], r["main_temp"], r["main_dew_point"]) for r in star_natural_weather_facts(store).collect()}
    assert facts == {("alpha", 281.5, None), ("alpha", 281.5, 270.5), ("beta", 283.5, None)}
    assert store.read("weather_fact").count() == 3
