"""Time expressions.

Trip times are New York wall-clock readings kept as ``TIMESTAMP_NTZ``; live
feed times are UTC instants (``TIMESTAMP``).  Every expression here gives the
same answer whatever ``spark.sql.session.timeZone`` is, so no helper formats an
instant through the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of a second; anything else is not a time.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

DISPLAY_ZONE = "America/New_York"

_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Text to ``TIMESTAMP_NTZ``; NULL for NULL, ``N/A``, bad dates or other shapes."""
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def minute_index(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock, seconds dropped."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 -> 10:01:01 is 1)."""
    return minute_index(end) - minute_index(start)


def month_label(ts: Column | str) -> Column:
    """``yyyyMM`` of a date or wall-clock timestamp."""
    ts = _col(ts)
    return F.format_string("%04d%02d", F.year(ts), F.month(ts))


def utc_day(instant: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(instant))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour_start(instant: Column | str) -> Column:
    """Start of the UTC clock hour holding an instant."""
    secs = F.unix_seconds(_col(instant))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * 3600)


def utc_wallclock(instant: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH_NTZ))


def local_wallclock(instant: Column | str, zone: str = DISPLAY_ZONE) -> Column:
    """Wall-clock reading of an instant in ``zone``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wallclock(instant))


def new_york_label(instant: Column | str) -> Column:
    """An instant as a New York label such as ``2026-07-01 11:20:00 AM EDT``.

    The 12-hour clock shows 12 for noon and midnight; the zone abbreviation is
    EDT when the offset in force is -4 hours and EST otherwise.  A NULL instant
    gives a NULL label.
    """
    instant = _col(instant)
    utc = utc_wallclock(instant)
    local = F.convert_timezone(F.lit("UTC"), F.lit(DISPLAY_ZONE), utc)
    offset_hours = F.timestamp_diff("HOUR", utc, local)
    hour = F.hour(local)
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    label = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d %s %s",
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        hour12,
        F.minute(local),
        F.second(local),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
        F.when(offset_hours == -4, F.lit("EDT")).otherwise(F.lit("EST")),
    )
    return F.when(instant.isNotNull(), label)
