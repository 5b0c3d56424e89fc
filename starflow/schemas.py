"""Declared schemas of the raw inputs and of the five star tables.

Payload schemas list the fields the star uses, in the order the weather and
air-pollution services write them.  Callers may pass wider schemas; every
operator selects columns by name, so extra fields flow through.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One row per delivery of one poll: both responses for one city at one fetch time.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("weather_status", T.IntegerType()),
        T.StructField("weather_body", T.StringType()),
        T.StructField("pollution_status", T.IntegerType()),
        T.StructField("pollution_body", T.StringType()),
    ]
)

CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

COORD = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

# Current-weather payload: the fields the star reads.
WEATHER_PAYLOAD = T.StructType(
    [
        T.StructField("coord", COORD),
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.LongType()),
                    T.StructField("humidity", T.LongType()),
                    T.StructField("sea_level", T.LongType()),
                    T.StructField("grnd_level", T.LongType()),
                ]
            ),
        ),
        T.StructField("visibility", T.LongType()),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.LongType()),
    ]
)

# Every field the current-weather service is known to send, in body order.
# Used to order the columns of a full flattening; unknown fields are appended.
WEATHER_BODY_ORDER = [
    "coord", "weather", "base", "main", "visibility", "wind", "clouds", "rain",
    "snow", "dt", "sys", "timezone", "id", "name", "cod",
]

COMPONENT_NAMES = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

POLLUTION_READING = T.StructType(
    [
        T.StructField("main", T.StructType([T.StructField("aqi", T.LongType())])),
        T.StructField(
            "components",
            T.StructType([T.StructField(c, T.DoubleType()) for c in COMPONENT_NAMES]),
        ),
        T.StructField("dt", T.LongType()),
    ]
)

POLLUTION_PAYLOAD = T.StructType(
    [
        T.StructField("coord", COORD),
        T.StructField("list", T.ArrayType(POLLUTION_READING)),
    ]
)

# Archive documents: city -> list of {timestamp, data}; data kept as JSON text.
ARCHIVE_DOCUMENT = T.MapType(
    T.StringType(),
    T.ArrayType(
        T.StructType(
            [T.StructField("timestamp", T.StringType()), T.StructField("data", T.StringType())]
        )
    ),
)

# Star tables: column order is part of the published layout (loads are positional).
DATE_DIM = (
    "date_sk bigint, date_time timestamp_ntz, date date, year bigint, month bigint, "
    "day bigint, weekday string, hour bigint, is_weekend boolean"
)
LOCATION_DIM = (
    "location_sk bigint, city string, sys_country string, coord_lon double, "
    "coord_lat double, timezone bigint, base string"
)
WEATHER_DIM = (
    "weather_sk bigint, weather_id bigint, weather_main string, "
    "weather_description string, weather_icon string"
)
POLLUTION_MEASURES = ["pollution_main_aqi"] + [f"pollution_components_{c}" for c in COMPONENT_NAMES]
POLLUTANTS_FACT = (
    "pollutants_sk bigint, location_sk bigint, weather_sk bigint, date_sk bigint, "
    "pollution_main_aqi bigint, "
    + ", ".join(f"pollution_components_{c} double" for c in COMPONENT_NAMES)
)
WEATHER_MEASURES = [
    "main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
    "main_pressure", "main_humidity", "main_sea_level", "main_grnd_level", "visibility",
]
WEATHER_FACT = (
    "weather_fact_sk bigint, weather_sk bigint, location_sk bigint, date_sk bigint, "
    "sunrise_date_sk bigint, sunset_date_sk bigint, main_temp double, main_feels_like double, "
    "main_temp_min double, main_temp_max double, main_pressure bigint, main_humidity bigint, "
    "main_sea_level bigint, main_grnd_level bigint, visibility bigint"
)

STAR_TABLES = {
    "date_dim": DATE_DIM,
    "location_dim": LOCATION_DIM,
    "weather_dim": WEATHER_DIM,
    "pollutants_fact": POLLUTANTS_FACT,
    "weather_fact": WEATHER_FACT,
}

# Kept beside the facts: the conditions that each city has shown.
CITY_CONDITIONS = "location_sk bigint, weather_sk bigint"
# Kept once places were merged: every name of each place.
CITY_SPELLINGS = "location_sk bigint, city string"
# Kept once polls were withdrawn: when those were fetched, the end excluded.
WITHDRAWN_PERIODS = "from_time timestamp_ntz, to_time timestamp_ntz"

SURROGATE_KEYS = {
    "date_dim": "date_sk",
    "location_dim": "location_sk",
    "weather_dim": "weather_sk",
    "pollutants_fact": "pollutants_sk",
    "weather_fact": "weather_fact_sk",
}

NATURAL_KEYS = {"date_dim": "date_time", "location_dim": "city", "weather_dim": "weather_id"}


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return T.StructType.fromDDL(ddl).fieldNames()


def measures_of(ddl: str) -> list[str]:
    """The measures of a fact table: its columns that aren't keys."""
    return [c for c in ddl_columns(ddl) if not c.endswith("_sk")]


def widened(ddl: str, found: list[str], prefix: str) -> str:
    """``ddl`` with those of the columns ``found`` that are named ``prefix...``
    and are new to it; new measures are numbers."""
    new = [c for c in found if c.startswith(prefix) and c not in ddl_columns(ddl)]
    return ", ".join([ddl, *[f"`{c}` double" for c in new]])


def ddl_schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
