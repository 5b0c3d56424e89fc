"""Request addresses for the geocoding, weather and air-pollution services.

Credentials are added by the transport when a request is sent, so they never
enter a column, a plan or a log line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow.functions.time import ColumnOrName, _col

# Service paths, relative to the base address.
GEOCODE_PATH = "/geo/1.0/direct"
WEATHER_PATH = "/data/2.5/weather"
POLLUTION_PATH = "/data/2.5/air_pollution"


def _plain_number(c: Column) -> Column:
    # Plain decimal text that reads back as the same double (no exponent).
    return F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")


def request_url(base: str, kind: str, name: ColumnOrName | None = None,
                lat: ColumnOrName | None = None, lon: ColumnOrName | None = None) -> Column:
    """Build a request: kind 'geocode' takes a name, 'weather' and 'pollution'
    take coordinates.  The name is form-encoded (UTF-8 percent-encoding,
    space as '+')."""
    base = base.rstrip("/")
    if kind == "geocode":
        return F.concat(F.lit(base + GEOCODE_PATH + "?q="), F.url_encode(_col(name)))
    path = {"weather": WEATHER_PATH, "pollution": POLLUTION_PATH}[kind]
    la, lo = _col(lat), _col(lon)
    return F.when(la.isNotNull() & lo.isNotNull(), F.concat(
        F.lit(base + path + "?lat="), _plain_number(la), F.lit("&lon="), _plain_number(lo)))
