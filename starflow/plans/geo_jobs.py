"""Location-list jobs: geocoding from recorded replies, request building and checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starflow.plans import star
from starflow.plans.star_jobs import load_observations
from starflow.sources.geocode import (
    geocode_ambiguity_report,
    geocode_locations,
    geocode_vs_payload_coords,
    request_urls,
)

# Base address used when none is configured; the transport supplies credentials.
DEFAULT_SERVICE_BASE = "https://weather.example.org"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_locations(_read(spark, data_dir, "places"), _read(spark, data_dir, "geo_replies"))


def geocode_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place resolved to the coordinates of its latest reply's first match."""
    return geocoded(spark, data_dir)


def geocode_ambiguity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose geocoder answer held several matches."""
    return geocode_ambiguity_report(_read(spark, data_dir, "places"), _read(spark, data_dir, "geo_replies"))


def request_urls_job(spark: SparkSession, data_dir: str, base: str = DEFAULT_SERVICE_BASE) -> DataFrame:
    """Geocoding and feed requests per place, without credentials."""
    return request_urls(geocoded(spark, data_dir), base)


def geocode_vs_payload_coords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded coordinates against the coordinates the weather service reports."""
    w, _ = load_observations(spark, data_dir)
    return geocode_vs_payload_coords(geocoded(spark, data_dir), star.build_location_dim(w))
