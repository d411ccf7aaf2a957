"""UTC calendar units of timestamps, whatever the session time zone.

Spark truncates timestamps and takes dates in the session time zone. Mail is
grouped by UTC months, weeks and days, so these helpers shift an instant to
its UTC wall-clock reading, truncate, and shift the result back.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def utc_floor(ts: Column | str, unit: str) -> Column:
    """The instant at which the UTC ``unit`` ('month', 'week', 'day', ...) holding ``ts`` starts."""
    zone = _session_zone()
    c = F.col(ts) if isinstance(ts, str) else ts
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return F.date_trunc(unit, c)
    return F.from_utc_timestamp(F.date_trunc(unit, F.to_utc_timestamp(c, zone)), zone)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    zone = _session_zone()
    c = F.col(ts) if isinstance(ts, str) else ts
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, zone))
