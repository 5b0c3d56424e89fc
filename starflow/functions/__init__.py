"""Column functions: built-in Spark expressions for times, payloads and requests."""

from starflow.functions.payload import canonical_json, is_json_object, is_json_value, parse_payload, serialize_envelope
from starflow.functions.text import fold_city_name
from starflow.functions.time import (
    calendar_parts,
    epoch_seconds,
    epoch_to_timestamp,
    floor_hour,
    hour_of,
    ingest_timestamp,
    is_weekend,
    parse_timestamp,
    seconds_between,
    weekday_name,
)
from starflow.functions.urls import request_url

__all__ = [
    "calendar_parts",
    "canonical_json",
    "epoch_seconds",
    "epoch_to_timestamp",
    "floor_hour",
    "fold_city_name",
    "hour_of",
    "ingest_timestamp",
    "is_json_object",
    "is_json_value",
    "is_weekend",
    "parse_payload",
    "parse_timestamp",
    "request_url",
    "seconds_between",
    "serialize_envelope",
    "weekday_name",
]
