"""Parsing of event time text and time arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from fleetlake.schemas import EVENT_TIME_FORMAT, EVENT_TIME_PATTERN


def parse_event_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` text as a UTC instant; anything else is NULL.

    The shape check keeps lenient pattern parsing from accepting other forms,
    and ``try_to_timestamp`` turns impossible dates into NULL instead of failing.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(col, F.lit(EVENT_TIME_FORMAT)))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch, with microsecond fraction, as a double."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col) / F.lit(1_000_000.0)


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Exact ``end - start`` in hours (NULL when either side is NULL)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(3_600_000_000.0)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp or date, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")
