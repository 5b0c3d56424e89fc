"""Time functions on zone-less (TIMESTAMP_NTZ) values.

Every function here is independent of the session time zone: epoch seconds
are read as UTC wall time, and differences and hours are taken from the parts
of a timestamp.  ``date_trunc`` and ``timestamp_diff`` would go through the
session zone and move values that fall in its daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch seconds -> zone-less UTC timestamp; null stays null."""
    return F.timestamp_add("SECOND", _col(c), F.expr(_EPOCH))


def epoch_seconds(c: ColumnOrName) -> Column:
    """Zone-less timestamp -> whole epoch seconds (floored)."""
    t = _col(c)
    return (F.unix_date(t.cast("date")).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))


def epoch_micros(c: ColumnOrName) -> Column:
    """Zone-less timestamp -> epoch microseconds."""
    fraction = F.date_part(F.lit("SECOND"), _col(c)) - F.second(_col(c))
    return epoch_seconds(c) * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end - start in seconds, fractions kept, as a double."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1e6)


def floor_hour(c: ColumnOrName) -> Column:
    """Truncate a zone-less timestamp to its hour, as a zone-less timestamp."""
    return hour_of(epoch_seconds(c))


def hour_of(epoch: ColumnOrName) -> Column:
    """Epoch seconds -> the zone-less UTC hour it falls in."""
    e = _col(epoch)
    return epoch_to_timestamp(e - F.pmod(e, F.lit(3600)))


def parse_timestamp(c: ColumnOrName) -> Column:
    """Stored text such as '2024-01-01 05:00:00' or ISO-8601 with 'T' and a
    fraction -> zone-less timestamp; other text gives null."""
    return F.regexp_replace(_col(c), "T", " ").try_cast("timestamp_ntz")


def weekday_name(date: ColumnOrName) -> Column:
    """Full English day name of a date ('Saturday')."""
    return F.date_format(_col(date), "EEEE")


def is_weekend(date: ColumnOrName) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(date)).isin(1, 7)


def calendar_parts(ts: ColumnOrName) -> list[Column]:
    """Calendar attributes of an hour: date, year, month, day, weekday, hour, is_weekend.

    The weekday is named from the date (a cast), never from the timestamp, so
    no session-zone conversion can shift it.
    """
    t = _col(ts)
    d = t.cast("date")
    return [
        d.alias("date"),
        F.year(t).cast("bigint").alias("year"),
        F.month(t).cast("bigint").alias("month"),
        F.dayofmonth(t).cast("bigint").alias("day"),
        weekday_name(d).alias("weekday"),
        F.hour(t).cast("bigint").alias("hour"),
        is_weekend(d).alias("is_weekend"),
    ]


def ingest_timestamp(ts: ColumnOrName) -> Column:
    """Fetch time as ISO-8601 text ('2024-01-01T05:00:00.123456')."""
    return F.replace(_col(ts).cast("string"), F.lit(" "), F.lit("T"))
