"""Dimension lookups: natural values to surrogate keys by broadcast joins.

Dimensions are small (one row per hour, city or condition code); they are
broadcast only behind a row-count check, otherwise the join shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions import floor_hour
from starflow.operators.keys import broadcast_if_small


def _small(dim: DataFrame, rows: int | None) -> DataFrame:
    return broadcast_if_small(dim, rows=rows)


def lookup_date_key(fact: DataFrame, date_dim: DataFrame, ts_col: str, key: str = "date_sk",
                    how: str = "inner", floor: bool = True, rows: int | None = None) -> DataFrame:
    """Replace ``ts_col`` by the ``date_sk`` of its hour.  The default inner
    lookup drops rows without a time."""
    dim = _small(date_dim.select(F.col("date_time").alias("_dt"), F.col("date_sk").alias(key)), rows)
    hour = floor_hour(ts_col) if floor else F.col(ts_col)
    joined = fact.withColumn("_h", hour).join(dim, F.col("_h") == F.col("_dt"), how)
    return joined.drop("_h", "_dt", ts_col)


def lookup_date_roles(fact: DataFrame, date_dim: DataFrame, roles: Mapping[str, str],
                      floor: bool = True, rows: int | None = None) -> DataFrame:
    """Role-playing calendar: one left lookup per ``{time column: key name}``;
    a missing time gives a null key."""
    out = fact
    for ts_col, key in roles.items():
        out = lookup_date_key(out, date_dim, ts_col, key, how="left", floor=floor, rows=rows)
    return out


def lookup_location_key(fact: DataFrame, location_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Left lookup ``city`` -> ``location_sk``; drops ``city``."""
    dim = _small(location_dim.select(F.col("city").alias("_city"), "location_sk"), rows)
    return fact.join(dim, F.col("city") == F.col("_city"), "left").drop("city", "_city")


def lookup_condition_key(fact: DataFrame, weather_dim: DataFrame, rows: int | None = None) -> DataFrame:
    """Left lookup ``weather_id`` -> ``weather_sk``, a null id finding the null row."""
    dim = _small(weather_dim.select(F.col("weather_id").alias("_wid"), "weather_sk"), rows)
    cond = F.col("weather_id").eqNullSafe(F.col("_wid"))
    return fact.join(dim, cond, "left").drop("weather_id", "_wid")
