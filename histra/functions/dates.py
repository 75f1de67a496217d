"""Calendar helpers that do not depend on the session time zone.

Source timestamps are UTC instants. Turning them into calendar days through
``to_date`` would follow ``spark.sql.session.timeZone``; deriving the day from
the epoch microseconds gives the UTC day whatever the session says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Day 0 of spreadsheet serial day numbers: serial 25569 is 1970-01-01.
SERIAL_ORIGIN = _dt.date(1899, 12, 30)


def epoch_micros(day: _dt.date) -> int:
    """Microseconds since 1970-01-01T00:00Z of midnight UTC of ``day``."""
    return (day - _dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp, read in UTC (floor division, exact)."""
    m = F.unix_micros(ts)
    return F.date_from_unix_date(
        ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def is_utc_midnight_of(ts: Column, day: _dt.date) -> Column:
    """True when ``ts`` is exactly midnight UTC of ``day``."""
    return F.unix_micros(ts) == F.lit(epoch_micros(day))


def serial_to_date(serial: Column) -> Column:
    """Spreadsheet day number to a calendar date; null stays null."""
    return F.date_add(F.lit(SERIAL_ORIGIN), serial)


def parse_iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to DATE; unparsable text becomes null, not an error."""
    return F.try_to_date(text, "yyyy-MM-dd")


def days_since_epoch(d: Column) -> Column:
    """Days from 1970-01-01 to a DATE, as a double clock value."""
    return F.unix_date(d).cast("double")


def utc_years_between(ts: Column, first: int, last: int) -> Column:
    """Whether a timestamp lies in the UTC years ``first`` to ``last``: a
    range on the stored value, so that a file scan can skip the rest."""
    start, end = (F.timestamp_seconds(F.lit((_dt.date(y, 1, 1) - _dt.date(1970, 1, 1)).days * 86_400)) for y in (first, last + 1))
    return (ts >= start) & (ts < end)
