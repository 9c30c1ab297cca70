"""Strict parsing of the feeds' date and time text.

Feeds deliver dates as ``yyyy-MM-dd`` text and timestamps as ISO text without
a zone, with ``T`` or one space between date and time and an optional
fraction of up to six digits.  Anything else -- empty text, ``N/A``,
day-first forms, impossible calendar dates such as ``2025-02-30`` -- parses
to NULL so that the data-quality rules, not an exception, decide what happens
to the row.  Timestamps are read in the session time zone, which the library
pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted as a calendar date and as a date-time.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO date-time text to a timestamp; any other text, or an impossible date, to NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date to a date; anything else to NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def timestamp_unparseable(c: Column | str) -> Column:
    """True for non-null text that does not parse as a timestamp."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def date_unparseable(c: Column | str) -> Column:
    """True for non-null text that does not parse as a date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (microsecond exact)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / F.lit(60_000_000)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros / F.lit(3_600_000_000.0)
