"""Event-time parsing and time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, optional fraction,
# then 'Z' or a +HH:MM / -HH:MM offset (ZONED), or nothing, meaning UTC (PLAIN).
EVENT_TIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
EVENT_TIME_PLAIN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event time text to a timestamp instant, NULL when it is not a real time.

    The shape is checked with an anchored pattern; text without a zone gets an
    explicit 'Z', so the result never depends on the session time zone.
    ``try_cast`` then turns impossible calendar values (February 30, hour 24)
    into NULL instead of raising under ANSI mode. One pattern test and one
    cast per row keep this inside generated code.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_ZONED), t.try_cast("timestamp")).when(
        t.rlike(EVENT_TIME_PLAIN), F.concat(t, F.lit("Z")).try_cast("timestamp")
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; jobs pin the session zone to UTC."""
    return F.to_date(_col(ts))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def elapsed_time(start: Column | str, end: Column | str) -> dict[str, Column]:
    """Whole seconds between two times (difference of whole epoch seconds) and
    the whole minutes and hours in that total (totals, not remainders)."""
    sec = epoch_seconds(end) - epoch_seconds(start)
    return {
        "minutes": F.floor(sec / 60),
        "seconds": sec.cast("long"),
        "hours": F.floor(sec / 3600),
    }
