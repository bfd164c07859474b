"""Timestamp helpers that give the same answer whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


HOUR = 3_600_000_000


def utc_hour_start(ts: Column) -> Column:
    """``ts`` truncated to the start of its hour in UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text without zone suffix; the microsecond fraction only when non-zero."""
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1_000_000))
    seconds = ((micros - fraction) / 1_000_000).cast("decimal(18,6)")
    # a timestamp without zone: every hour exists, whatever the session zone
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    base = F.replace(wall.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(fraction == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))


def from_iso_utc(text: Column) -> Column:
    """ISO-8601 text written in UTC without a zone suffix, back to a timestamp."""
    return F.to_timestamp(F.concat(text, F.lit("Z")))
