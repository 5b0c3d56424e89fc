"""Generic operators on small rows the test builds (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starflow.functions import floor_hour, seconds_between
from starflow.operators.dimensional import append_facts, assign_keys, distinct_hours
from starflow.operators.keys import number_rows
from starflow.operators.reshape import (
    drop_if_present, flatten_structs, keys_first, promote_first, select_matching, union_history,
)
from starflow.operators.sequence import exact_group_median, previous_in_sequence
from starflow.plans.star import join_feeds_by_city


def test_number_rows_dense_in_order_across_buckets(spark):
    rows = [(i, f"k{i % 7}", dt.datetime(2024, 1, 1 + i % 5, i % 24)) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, k string, t timestamp_ntz")
    out = number_rows(df, "sk", ["t", "id"], bucket_by=[F.col("t").cast("date")], start=10)
    got = [r["id"] for r in out.orderBy("sk").collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    assert got == want
    assert out.agg(F.min("sk"), F.max("sk")).first() == (10, 209)
    hashed = assign_keys(df, "sk", ["t", "id"])
    assert sorted(r[0] for r in hashed.select("sk").collect()) == list(range(200))


def test_append_facts_modes_and_nulls(spark):
    existing = spark.createDataFrame([(0, 1, None), (1, 2, 3.0)], "sk bigint, a bigint, b double")
    new = spark.createDataFrame([(1, None), (1, None), (2, 3.0), (4, 5.0)], "a bigint, b double")
    add = append_facts(existing, new, "sk")
    assert [tuple(r) for r in add.collect()] == [(2, 4, 5.0)]
    replay = append_facts(existing, new, "sk", mode="replay")
    assert sorted(r["sk"] for r in replay.collect()) == [2, 3, 4]


def test_distinct_hours_first_seen(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 5, 59)), (2, dt.datetime(2024, 1, 1, 5, 1)), (3, None)],
        "id bigint, t timestamp_ntz")
    out = distinct_hours(df, "t", ["id"]).collect()
    assert [(r["date_time"].hour, r["first"]["id"]) for r in out] == [(5, 1)]


def test_reshape_helpers(spark):
    df = spark.createDataFrame([({"a": {"b": 1}, "l": [{"x": 1, "y": "p"}, {"x": 2, "y": "q"}]},)],
                               "v struct<a:struct<b:int>, l:array<struct<x:int,y:string>>>").select("v.*")
    flat = flatten_structs(promote_first(df, "l", "first"))
    assert flat.columns == ["a_b", "first_x", "first_y"] and tuple(flat.first()) == (1, 1, "p")
    empty = spark.createDataFrame([([],)], "l array<struct<x:int>>")
    assert promote_first(empty, "l", "p").first()["p_x"] is None
    assert drop_if_present(flat, ["nope", "a_b"]).columns == ["first_x", "first_y"]
    assert keys_first(flat, ["first_y"]).columns == ["first_y", "a_b", "first_x"]
    m = spark.createDataFrame([(1, 2, 3)], "main_a int, weather_main int, pollution_main_aqi int")
    assert select_matching(m, "^main.*").columns == ["main_a"]
    u = union_history(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, 3)], "a int, b int"))
    assert sorted(tuple(r) for r in u.collect()) == [(1, None), (2, 3)]


def test_previous_in_sequence_crosses_bucket_borders(spark):
    rows = [("c", i, dt.datetime(2024, 1, 1 + i // 3, i % 3), i % 2 if i != 4 else None) for i in range(9)]
    rows.append(("d", 100, dt.datetime(2024, 1, 2), 7))
    df = spark.createDataFrame(rows, "city string, id bigint, t timestamp_ntz, v bigint")
    out = previous_in_sequence(df, ["city"], ["t", "id"], ["v"], F.col("t").cast("date"))
    got = {r["id"]: (r["has_prev"], r["prev_v"]) for r in out.collect()}
    for i in range(9):
        want = (False, None) if i == 0 else (True, rows[i - 1][3])
        assert got[i] == want, i
    assert got[100] == (False, None)


def test_exact_median_even_odd_and_duplicates(spark):
    vals = [("a", v) for v in [1.0, 1.0, 2.0, 10.0]] + [("b", v) for v in [5.0, 3.0, 4.0]] + [("c", None)]
    med = {r["g"]: r["median"] for r in exact_group_median(
        spark.createDataFrame(vals, "g string, x double"), ["g"], "x").collect()}
    assert med == {"a": 1.5, "b": 4.0}


def test_join_feeds_by_city_is_the_product(spark):
    w = spark.createDataFrame([(1, "c", None, 10), (2, "c", None, 11), (3, "e", None, 1)],
                              "poll_id bigint, city string, fetched_at timestamp_ntz, t bigint")
    p = spark.createDataFrame([(1, "c", None, 5.0, 800), (2, "c", None, 6.0, 801), (4, "z", None, 1.0, 1)],
                              "poll_id bigint, city string, fetched_at timestamp_ntz, pm double, weather_id bigint")
    assert join_feeds_by_city(w, p).count() == 4


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_hours_do_not_depend_on_the_session_zone(spark, zone):
    """02:30 does not exist in the two other zones on these days."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("""SELECT timestamp_ntz'2024-03-31 02:30:15.25' AS a, timestamp_ntz'2024-03-31 03:10:00' AS b
                            UNION ALL SELECT timestamp_ntz'2024-03-10 02:30:15.25', timestamp_ntz'2024-03-10 03:10:00'""")
        got = rows.select(floor_hour("a").cast("string"), floor_hour("b").cast("string"), seconds_between("a", "b")).collect()
        assert sorted(map(tuple, got)) == [(f"{day} 02:00:00", f"{day} 03:00:00", 2384.75) for day in ("2024-03-10", "2024-03-31")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
