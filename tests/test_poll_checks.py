"""Checks of response bodies and poll ages, on invented polls."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starflow.functions import is_json_object
from starflow.plans.reports import feed_lag_stats


def test_json_objects_are_told_without_rewriting_bodies(spark, capsys):
    bodies = {'{"a": 1}': True, ' \r\n\t{"a": [1]}\t\n ': True, "{}": True, '{"a": 1} x': False, "[1]": False,
              '{"a": ': False, "": False, "<html>": False, "{": False, None: False}
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object("body").alias("ok"))
    assert {r.body: r.ok for r in found.collect()} == bodies
    found.explain()
    assert "translate" not in capsys.readouterr().out


def test_poll_ages_need_no_join_and_count_copies_once(spark, capsys):
    start = datetime(2024, 1, 1)
    seconds = int((start - datetime(1970, 1, 1)).total_seconds())
    polls = [(1, "A", start, start + timedelta(hours=2), seconds - 60, [seconds - 30]), (2, "A", start, start, None, [])]
    rows = spark.createDataFrame([*polls, polls[0]], "poll_id long, city string, fetched_at timestamp_ntz, received_at timestamp_ntz, dt long, at array<long>")
    ages = feed_lag_stats(rows.select("poll_id", "city", "fetched_at", "received_at", F.struct("dt").alias("w"),
                                      F.struct(F.transform("at", lambda t: F.struct(t.alias("dt"))).alias("list")).alias("p")))
    assert [tuple(r) for r in ages.collect()] == [("A", 2, 60.0, 60.0, 30.0, 30.0, 7200.0, 1)]
    ages.explain()
    assert "Join" not in capsys.readouterr().out
