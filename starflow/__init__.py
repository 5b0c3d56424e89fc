"""starflow: Spark-native star-schema builds over polled weather and air-quality data.

The package turns nested, polled JSON observations into an incrementally
maintained star schema (calendar, location and condition dimensions; pollutant
and weather facts) and offers the analyses that schema exists for.  Every
operator is a plain function over DataFrames, usable with ``df.transform``.
"""

__version__ = "0.1.0"
