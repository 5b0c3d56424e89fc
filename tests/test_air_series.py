"""Correlations and gap filling on small invented series."""

from datetime import datetime, timedelta

from starflow.plans.air_quality import gap_fill_interpolation, pm25_humidity_correlation

START = datetime(2024, 1, 1)


def test_correlation_of_constant_values_is_null(spark):
    polls = [(1, "Still", 5.0, 80), (2, "Still", 7.0, 80), (3, "Once", 5.0, 70),
             (4, "Moving", 1.0, 60), (5, "Moving", 2.0, 62), (6, "Moving", 3.0, 64)]
    rows = spark.createDataFrame(polls, "poll_id long, city string, pollution_components_pm2_5 double, main_humidity int")
    got = pm25_humidity_correlation(rows.drop("pollution_components_pm2_5"), rows.select("poll_id", "pollution_components_pm2_5"))
    found = {r.city: (r.pairs, r.correlation and round(r.correlation, 9)) for r in got.collect()}
    assert found == {"Still": (2, None), "Once": (1, None), "Moving": (3, 1.0)}


def test_gaps_are_filled_without_comparing_all_hours_of_a_city(spark, capsys):
    present = {0: 10.0, 1: 20.0, 5: 40.0, 6: None, 7: 44.0}
    rows = spark.createDataFrame([("A", START + timedelta(hours=h), v) for h, v in present.items()] + [("B", START, 1.0)],
                                 "city string, hour timestamp_ntz, pollution_components_pm2_5 double")
    filled = gap_fill_interpolation(rows)
    found = [(r.city, (r.hour - START) // timedelta(hours=1), r.pm2_5, r.filled) for r in filled.orderBy("city", "hour").collect()]
    assert found == [("A", 0, 10.0, False), ("A", 1, 20.0, False), ("A", 2, 25.0, True), ("A", 3, 30.0, True), ("A", 4, 35.0, True),
                     ("A", 5, 40.0, False), ("A", 6, 42.0, True), ("A", 7, 44.0, False), ("B", 0, 1.0, False)]
    # a frame that reaches to the end of the series is gone through again for every hour
    filled.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out
