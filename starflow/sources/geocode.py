"""Geocoding the location list, from recorded replies or live.

Resolution from recorded geocoder replies is pure table work.  Live requests
go through a transport (see :mod:`starflow.sources.polling`)."""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.functions.urls import request_url
from starflow.sources.polling import Transport, ask

MATCHES = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
]))

def latest_reply(replies: DataFrame) -> DataFrame:
    """The latest reply per place by (requested_at, reply_id)."""
    g = replies.groupBy("place_id").agg(
        F.max(F.struct("requested_at", "reply_id", "status", "body")).alias("_r"))
    return g.select("place_id", F.col("_r.status").alias("status"), F.col("_r.body").alias("body"))


def parse_matches(status: str = "status", body: str = "body") -> tuple:
    """(matches count, parsed matches) for a 200 reply whose body is a JSON array."""
    ok = (F.col(status) == 200) & F.json_array_length(F.col(body)).isNotNull()
    n = F.when(ok, F.json_array_length(F.col(body)))
    parsed = F.when(ok, F.from_json(F.col(body), MATCHES))
    return n, parsed


def geocode_locations(places: DataFrame, replies: DataFrame) -> DataFrame:
    """Every place with its latest reply's status, match count and the
    coordinates of the first match.  Names stay exactly as entered."""
    reply = latest_reply(replies)
    x = places.select("place_id", "name").join(reply, "place_id", "left")
    n, parsed = parse_matches()
    first = F.get(parsed, 0)
    lat, lon = first.getField("lat"), first.getField("lon")
    return x.select("place_id", "name", F.col("status").cast("int").alias("status"),
                    n.cast("int").alias("matches"), lat.alias("lat"), lon.alias("lon"),
                    (lat.isNotNull() & lon.isNotNull()).alias("resolved"))


def geocode_ambiguity_report(places: DataFrame, replies: DataFrame) -> DataFrame:
    """Places whose reply held several matches: the match taken and the countries offered."""
    x = places.select("place_id", "name").join(latest_reply(replies), "place_id")
    n, parsed = parse_matches()
    y = x.select("place_id", "name", n.cast("int").alias("matches"), parsed.alias("_m"))
    countries = F.array_sort(F.array_distinct(F.filter(
        F.transform("_m", lambda m: m.getField("country")), lambda c: c.isNotNull())))
    return y.filter(F.col("matches") >= 2).select(
        "place_id", "name", "matches", F.get("_m", 0).getField("country").alias("chosen_country"),
        countries.alias("countries"))


def request_urls(geocoded: DataFrame, base: str) -> DataFrame:
    """Each place's geocoding request and, when resolved, its two feed requests."""
    return geocoded.select(
        "place_id",
        request_url(base, "geocode", name="name").alias("geocode_url"),
        F.when(F.col("resolved"), request_url(base, "weather", lat="lat", lon="lon")).alias("weather_url"),
        F.when(F.col("resolved"), request_url(base, "pollution", lat="lat", lon="lon")).alias("pollution_url"),
    )


def geocode_vs_payload_coords(geocoded: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Geocoded coordinates against those the weather service reports per city."""
    loc = location_dim.select(F.col("city"), "coord_lat", "coord_lon")
    x = geocoded.filter("resolved").join(loc, geocoded.name == loc.city, "inner")
    diff = F.greatest(F.abs(F.col("lat") - F.col("coord_lat")), F.abs(F.col("lon") - F.col("coord_lon")))
    return x.select("place_id", "city", F.col("lat").alias("geo_lat"), F.col("lon").alias("geo_lon"),
                    "coord_lat", "coord_lon", diff.alias("max_abs_diff"))


# ---------------------------------------------------------- live geocoding

GEOCODE_OUTPUT = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _geocoder(transport: Transport, pause_s: float):
    def run(batches):
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                status, body = ask(transport, rec.geocode_url, pause_s=pause_s)
                rows.append((rec.city, status, body))
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame(rows, columns=GEOCODE_OUTPUT.fieldNames())
    return run


def geocode_with_transport(locations: DataFrame, base: str, transport: Transport,
                           partitions: int = 1, pause_s: float = 0.2) -> DataFrame:
    """Resolve a table of names (column ``city``) through a live geocoder:
    coordinates of the first match; no match or a failed request leaves them
    null and the row is kept, with the status."""
    urls = locations.select("city", request_url(base, "geocode", name="city").alias("geocode_url"))
    replies = urls.repartition(partitions).mapInPandas(_geocoder(transport, pause_s), GEOCODE_OUTPUT)
    n, parsed = parse_matches()
    first = F.get(parsed, 0)
    return replies.select("city", "status", n.cast("int").alias("matches"),
                          first.getField("lat").alias("lat"), first.getField("lon").alias("lon"))
