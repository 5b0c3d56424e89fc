"""Archive documents that are dirty, repeated or re-spelt; all documents are made up."""

import json

import pytest
from pyspark.sql import functions as F

from starflow.functions import is_json_object
from starflow.plans import archive_jobs as ar
from starflow.session import new_run_dir
from starflow.sources.archives import read_archives
from tests.fixtures import D, pollution_body, weather_body

SCHEMA = "doc_id long, feed string, saved_at timestamp_ntz, body string"
WEATHER = json.loads(weather_body(D(1, 1), D(1, 6), D(1, 18), 800, "01d", 280.0))
AIR = json.loads(pollution_body(D(1, 1), 12.5))


def envelope(at, data):
    return {"timestamp": at, "data": data}


def document(doc_id, feed, cities, day=1, **dumps):
    return doc_id, feed, D(day, 12), json.dumps(cities, **dumps)


@pytest.fixture(scope="module")
def archives(spark):
    reordered = json.loads(json.dumps(WEATHER, sort_keys=True))
    times = ["2024-03-01T05:00:00", "2024-03-01T05:30:00.5", "2024-03-01T06:59:59", "2024-03-01T09:00:00", "not a time"]
    return spark.createDataFrame([
        document(1, "weather", {"alpha": [envelope(t, WEATHER) for t in times], "beta": [envelope(times[0], WEATHER)]}),
        document(2, "weather", {"alpha": [envelope(times[0], reordered)]}, day=2, indent=2),
        document(3, "pollution", {"alpha": [envelope(t, AIR) for t in (
            "2024-03-01T05:30:00", "2024-03-01T05:30:00.5", "2024-03-01T05:40:00", "2024-03-01T07:10:00", "2024-03-01T10:00:00")]}),
        (4, "weather", D(1, 12), '{"alpha": []} and more'), (5, "weather", D(1, 12), " \n"), (6, "weather", D(1, 12), '{"alpha": 3}'),
        (7, "pollution", D(1, 12), "{}"),
    ], SCHEMA)


def test_archives_become_polls_once(spark, archives):
    root = new_run_dir(spark, "t-archives")
    for _ in range(2):
        got = ar.archives_to_raw_log(archives, root)
        pairs = sorted((r["city"], r["fetched_at"], r["pollution_ts"]) for r in got.collect())
        # the first weather envelope is answered before the second; the third across the hour; the fourth an hour late
        assert pairs == [("alpha", D(1, 5), D(1, 5, 30)),
                         ("alpha", D(1, 5, 30).replace(microsecond=500000), D(1, 5, 30).replace(microsecond=500000)),
                         ("alpha", D(1, 6, 59).replace(second=59), D(1, 7, 10))]
        assert all(json.loads(r["weather_data"]) == WEATHER and json.loads(r["pollution_data"]) == AIR for r in got.collect())
    alone = {(r["feed"], r["city"], r["envelope_ts"]) for r in spark.read.parquet(f"{root}/unpaired").collect()}
    assert alone == {("weather", "alpha", D(1, 9)), ("weather", "alpha", None), ("weather", "beta", D(1, 5)),
                     ("pollution", "alpha", D(1, 5, 40)), ("pollution", "alpha", D(1, 10))}
    bad = {r["doc_id"]: r["problem"] for r in spark.read.parquet(f"{root}/corrupt_documents").collect()}
    assert bad == {4: "unparseable", 5: "empty", 6: "wrong_shape"}


def test_reordered_keys_are_the_same_envelope(archives):
    counts = {(r["feed"], r["city"]): r["repeated"] for r in ar.archive_envelope_dedup(read_archives(archives)).collect()}
    assert counts == {("weather", "alpha"): 1, ("weather", "beta"): 0, ("pollution", "alpha"): 0}
    rows = ar.archive_weather_rows(read_archives(archives)).where("city = 'alpha'")
    assert rows.count() == 5 and rows.where("envelope_ts = timestamp_ntz'2024-03-01 05:00:00'").first()["first_doc_id"] == 1


def test_divergence_and_locations_of_archives(archives):
    envelopes = read_archives(archives)
    only = ar.archive_feed_divergence(envelopes).where("city = 'beta'").collect()
    assert [tuple(r) for r in only] == [("beta", D(1, 5), "weather")]
    assert [r["city"] for r in ar.archive_location_dim(envelopes).collect()] == ["alpha"]


def test_only_whole_objects_are_objects(spark):
    texts = {'{"a": 1}': True, ' {"a": 1}\n': True, '{"a": 1} junk': False, '{"a": 1}{"b": 2}': False, '{"a": 1},{"b": 2}': False,
             '{"a": 1': False, "[1]": False, "3": False, "": False, "<html>{}</html>": False, "{}": True}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in got} == texts
    assert spark.range(1).select(is_json_object(F.lit(None).cast("string"))).first()[0] is False
