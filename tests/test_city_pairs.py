"""Pollutant facts of first and later batches, on invented readings."""

from starflow.plans.star import first_city_pairs, later_city_pairs


def test_pairs_get_dense_keys_and_are_not_shuffled(spark, capsys):
    readings = spark.createDataFrame([(s, h, float(h)) for s in (1, 2, 3) for h in range(50)], "location_sk long, date_sk long, value double")
    shown = [(1, 7), (1, 8), (1, None), (2, 7)]
    conditions = spark.createDataFrame(shown, "location_sk long, weather_sk long")
    pairs = first_city_pairs(readings, conditions, 1000, bound=10)
    rows = pairs.collect()
    assert sorted(r.pollutants_sk for r in rows) == list(range(1000, 1200))
    assert {(r.location_sk, r.weather_sk, r.date_sk, r.value) for r in rows} == {(s, w, h, float(h)) for s, w in shown for h in range(50)}
    capsys.readouterr()
    pairs.explain()
    last_join = capsys.readouterr().out.split("BroadcastHashJoin")[0]
    assert "Exchange" not in last_join


def test_later_batches_add_only_missing_pairs(spark):
    shown = [(1, 7), (1, 130), (1, None), (2, 7)]
    stored = [(i, s, w, h, float(h)) for i, (s, w, h) in enumerate((s, w, h) for s, w in shown for h in range(3))]
    stored = spark.createDataFrame(stored[1:], "pollutants_sk long, location_sk long, weather_sk long, date_sk long, value double")
    readings = spark.createDataFrame([(s, h, float(h)) for s in (1, 2) for h in (0, 3)], "location_sk long, date_sk long, value double")
    known = spark.createDataFrame(shown, "location_sk long, weather_sk long")
    added = spark.createDataFrame([(2, 8)], known.schema)
    pairs = later_city_pairs(readings, known, added, stored, 100, bound=10)
    rows = pairs.collect()
    # the one pair that was left out of the stored ones, all of the new hour, and the added condition at every hour
    assert {(r.location_sk, r.weather_sk, r.date_sk) for r in rows} == {
        (1, 7, 0), (1, 7, 3), (1, 130, 3), (1, None, 3), (2, 7, 3), *((2, 8, h) for h in range(4))}
    assert sorted(r.pollutants_sk for r in rows) == list(range(100, 109))
    again = later_city_pairs(readings, known, added, stored, 0, bound=10, again=True)
    assert again.count() == 2 * 3 + 2 * 2 + 2
