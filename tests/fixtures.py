"""Small poll rows built by the tests (invented values, not real observations)."""

from __future__ import annotations

import datetime as dt
import json

UTC0 = dt.datetime(1970, 1, 1)


def epoch(ts: dt.datetime) -> int:
    return int((ts - UTC0).total_seconds())


def weather_body(city_dt, sunrise, sunset, cond_id, icon, temp, timezone=0, visibility=10000,
                 description="clear sky", main="Clear", extra_conditions=()):
    body = {
        "coord": {"lon": 10.5, "lat": 20.25},
        "weather": [{"id": cond_id, "main": main, "description": description, "icon": icon},
                    *extra_conditions],
        "base": "stations",
        "main": {"temp": temp, "feels_like": temp - 1, "temp_min": temp - 2, "temp_max": temp + 2,
                 "pressure": 1000, "humidity": 50, "sea_level": 1000, "grnd_level": 990},
        "visibility": visibility,
        "dt": epoch(city_dt) if city_dt else None,
        "sys": {"country": "XX", "sunrise": epoch(sunrise) if sunrise else None,
                "sunset": epoch(sunset) if sunset else None},
        "timezone": timezone,
    }
    if visibility is None:
        del body["visibility"]
    return json.dumps(body)


def pollution_body(reading_dt, pm25, aqi=2, empty=False):
    if empty:
        return json.dumps({"coord": {"lon": 10.5, "lat": 20.25}, "list": []})
    item = {"main": {"aqi": aqi},
            "components": {"co": 200.0, "no": 1.0, "no2": 2.0, "o3": 3.0, "so2": 4.0,
                           "pm2_5": pm25, "pm10": pm25 * 2, "nh3": 0.5}}
    if reading_dt is not None:
        item["dt"] = epoch(reading_dt)
    return json.dumps({"coord": {"lon": 10.5, "lat": 20.25}, "list": [item]})


def poll(poll_id, city, fetched_at, wbody, pbody, ws=200, ps=200, received_at=None):
    return (poll_id, city, fetched_at, received_at or fetched_at, ws, wbody, ps, pbody)


def D(day, hh, mm=0):
    """A 2024-03 time: D(1, 23, 5) is 2024-03-01 23:05."""
    return dt.datetime(2024, 3, day, hh, mm)


def golden_polls():
    """Three polls in archive order; 2024-03-01 is a Friday."""
    return [
        poll(1, "alpha", D(1, 23, 5), weather_body(D(1, 22, 55), D(1, 6, 10), D(1, 17, 20), 800, "01n", 280.5),
             pollution_body(D(1, 23, 5), 10.0)),
        poll(2, "alpha", D(2, 0, 5), weather_body(D(2, 0, 1), D(2, 6, 8), D(2, 17, 22), 501, "10n", 279.0,
                                                  description="moderate rain", main="Rain"),
             pollution_body(D(2, 0, 5), 20.0)),
        poll(3, "beta", D(1, 23, 6), weather_body(D(1, 23, 2), D(1, 10, 30), D(1, 23, 15), 800, "01d", 295.25),
             pollution_body(D(1, 23, 5), 40.0)),
    ]


def write_polls(spark, rows, path):
    from starflow.schemas import POLL_SCHEMA

    spark.createDataFrame(rows, POLL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path
