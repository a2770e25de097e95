"""Date and duration expressions on TIMESTAMP_NTZ columns.

Order timestamps carry no zone, so every expression here works on the
wall-clock value as stored and never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(ts), "MMMM")


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar month boundaries crossed from ``earlier`` to ``later``.

    Jan 31 to Feb 1 is 1; the day of month plays no part.
    """
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("long")


def day_span(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour spans in ``later - earlier``, truncated toward zero.

    23:00 to 01:00 the next day is 0; the result is negative when ``earlier``
    is the later time, and NULL when either side is NULL.
    """
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("long")


def span_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Exact seconds (with the microsecond fraction) in ``later - earlier``."""
    interval = (_col(later) - _col(earlier)).cast("interval second")
    return interval.cast("decimal(24,6)")


def fractional_hours(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    return span_seconds(later, earlier).cast("double") / 3600


def fractional_days(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days, as a double."""
    return span_seconds(later, earlier).cast("double") / 86400
