"""The weather-adjusted trend on days made up with a known trend."""

import datetime as dt

import numpy as np
import pytest

from starflow.plans.adjusted_trend import WEATHER, weather_adjusted_trend

SCHEMA = "city string, date date, mean_pm2_5 double, mean_temp double, mean_humidity double, mean_wind double"


def made_up_days():
    rng = np.random.default_rng(8)
    rows = []
    for city, n in (("steady", 40), ("short", 5), ("calm", 12), ("one", 1)):
        for i in range(n):
            day = 2 * i + i % 2
            temp, humidity, wind = 280 + 0.3 * day + rng.normal(), 50 + 5 * rng.normal(), 0.0 if city == "calm" else rng.uniform(0, 9)
            rows.append((city, dt.date(2024, 1, 1) + dt.timedelta(day), 10 - 0.25 * day + 2 * temp - wind + 0.1 * humidity, temp, humidity, wind))
    return [*rows, ("steady", dt.date(2024, 9, 1), 5000.0, None, 50.0, 1.0)]


def test_known_trend_is_found(spark):
    rows = made_up_days()
    got = {r["city"]: r for r in weather_adjusted_trend(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r["days"] for c, r in got.items()} == {"steady": 40, "short": 5, "calm": 12, "one": 1}
    assert got["steady"]["adjusted_slope"] == pytest.approx(-0.25)
    assert got["short"]["adjusted_slope"] is got["calm"]["adjusted_slope"] is got["one"]["raw_slope"] is None
    for city in ("steady", "short"):
        own = [r for r in rows if r[0] == city and r[3] is not None]
        assert got[city]["raw_slope"] == pytest.approx(np.polyfit([r[1].toordinal() for r in own], [r[2] for r in own], 1)[0])


def test_units_do_not_matter(spark):
    days = spark.createDataFrame(made_up_days(), SCHEMA)
    other = days.withColumn(WEATHER[0], days[WEATHER[0]] * 1.8 - 459.67)
    a, b = ({r["city"]: r["adjusted_slope"] for r in weather_adjusted_trend(d).collect()} for d in (days, other))
    assert a["steady"] == pytest.approx(b["steady"]) and a["calm"] is b["calm"] is None
