"""Zone-free local timestamps at minute precision.

Trip exports write local times as ``yyyy-MM-dd H:m``: a real calendar date,
hour 0-23 and minute 0-59 with one or two digits each, and no seconds. The value
is built with ``try_make_timestamp_ntz`` from its parts, so no session time zone
or daylight-saving gap can move it, and an impossible date gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})\z"


def parse_local_minute(text: Column) -> Column:
    """``yyyy-MM-dd H:m`` text to TIMESTAMP_NTZ, or null when it is not one.

    One regular-expression test checks the shape; the parts are then cut out
    by position (the date part has a fixed width), which is much cheaper than
    extracting each group with the expression again.
    """
    clock = F.split(F.substring(text, 12, 5), ":", -1)
    return F.when(
        text.rlike(LOCAL_MINUTE_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).cast("int"),
            F.substring(text, 6, 2).cast("int"),
            F.substring(text, 9, 2).cast("int"),
            clock[0].cast("int"),
            clock[1].cast("int"),
            F.lit(0),
        ),
    )


LOCAL_MILLISECOND_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}\z"
)


def parse_local_milliseconds(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` text to milliseconds from 1970-01-01 00:00, zone-free; null when it is no real time."""
    minute = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        F.lit(0),
    )
    rest = F.substring(text, 18, 2).cast("long") * 1000 + F.substring(text, 21, 3).cast("long")
    return F.when(
        text.rlike(LOCAL_MILLISECOND_PATTERN), local_epoch_seconds(minute) * 1000 + rest
    )


_EPOCH_DAY = "1970-01-01"


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def local_epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock TIMESTAMP_NTZ, ignoring any zone.

    Built from the calendar date and the clock fields, which are read from the
    wall-clock value itself; arithmetic on timestamps would pass through the
    session time zone and shift local times that fall into a daylight-saving
    gap there.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("long")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days * 86400 + clock.cast("long")


def whole_minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, negative when reversed, zone-free."""
    return ((local_epoch_seconds(later) - local_epoch_seconds(earlier)) / 60).cast("long")


def local_to_instant(ts: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock time as that instant in UTC (a TIMESTAMP).

    Streaming watermarks need TIMESTAMP event times. Counting seconds from the
    epoch date keeps the conversion free of the session time zone, so windows
    still start on the wall-clock hour and half hour.
    """
    return F.timestamp_seconds(local_epoch_seconds(ts))


def instant_to_local(ts: Column) -> Column:
    """Inverse of :func:`local_to_instant`: a UTC instant back to a wall-clock TIMESTAMP_NTZ."""
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / 86400).cast("int")
    of_day = seconds - days.cast("long") * 86400
    date = F.date_add(F.lit(_EPOCH_DAY).cast("date"), days)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        (of_day / 3600).cast("int"),
        ((of_day % 3600) / 60).cast("int"),
        (of_day % 60).cast("int"),
    )
