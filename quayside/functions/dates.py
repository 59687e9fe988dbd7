"""Calendar arithmetic on timezone-free timestamps.

All functions work on ``timestamp_ntz`` values and never consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def day_of_week_sunday_zero(ts: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free time, as on a clock that never shifts."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + minutes * 60_000_000 + seconds


def elapsed_days(start: Column, end: Column, scale: int = 2) -> Column:
    """(end - start) in days, rounded half away from zero to ``scale`` places, as decimal(14, scale).

    Microsecond differences are divided as exact decimals, so 1.005 days rounds to 1.01.
    """
    micros = (micros_since_epoch(end) - micros_since_epoch(start)).cast("decimal(20,0)")
    days = micros / F.lit(_MICROS_PER_DAY).cast("decimal(12,0)")
    return F.round(days, scale).cast(f"decimal(14,{scale})")


def calendar_day_diff(start: Column, end: Column) -> Column:
    """Whole calendar days from start's date to end's date, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))
