"""Time parsing and conversion as Column expressions.

Text times are parsed leniently (``try_to_timestamp``): a value that does not
parse gives null instead of failing the job. Wall clocks are returned as
``TIMESTAMP_NTZ`` and instants as ``TIMESTAMP``; both assume a UTC session
(see :func:`wattcast.session.prepare`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.session import EASTERN

# Text layouts used by the sources: archived CSV lines (US 12-hour clock),
# load-feed items, weather-service arrays, and the two year-first layouts of
# exported CSV snapshots.
ARCHIVE_TIME = "M/d/yyyy h:mm:ss a"
FEED_TIME = "yyyy-MM-dd'T'HH:mm:ss"
WEATHER_TIME = "yyyy-MM-dd'T'HH:mm"
SNAPSHOT_TIME = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_TIME_SHORT = "yyyy-MM-dd HH:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c, fmt: str) -> Column:
    """Text read as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_wall_clock(c, fmt: str) -> Column:
    """Text read as a wall clock without zone; null when it does not parse."""
    return parse_instant(c, fmt).cast("timestamp_ntz")


def parse_any_wall_clock(c, formats=(SNAPSHOT_TIME, SNAPSHOT_TIME_SHORT, ARCHIVE_TIME, FEED_TIME, WEATHER_TIME)) -> Column:
    """First layout that parses wins."""
    return F.coalesce(*[parse_wall_clock(c, f) for f in formats])


def to_wall_clock(instant, tz: str = EASTERN) -> Column:
    """Wall clock in ``tz`` of a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(instant).cast("timestamp_ntz"))


def wall_clock_to_instant(wall, tz: str = EASTERN) -> Column:
    """UTC instant of a wall clock in ``tz`` (used for unambiguous local midnights)."""
    return F.to_utc_timestamp(_col(wall).cast("timestamp"), tz)


def local_date(instant, tz: str = EASTERN) -> Column:
    """Calendar date in ``tz`` of a UTC instant."""
    return F.to_date(to_wall_clock(instant, tz))


def day_start_instant(day, tz: str = EASTERN) -> Column:
    """UTC instant of local midnight starting ``day``."""
    return wall_clock_to_instant(_col(day).cast("timestamp_ntz"), tz)


def local_day_hours(day, tz: str = EASTERN) -> Column:
    """Length in hours (23, 24 or 25) of the local calendar day ``day``."""
    start = day_start_instant(day, tz)
    end = day_start_instant(F.date_add(_col(day), 1), tz)
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("long")


def in_years(c, years) -> Column:
    """``c`` (a date) falls in one of ``years``, written as date ranges so the
    predicate reaches the Parquet scan instead of staying above it."""
    cond = None
    for y in sorted(set(int(v) for v in years)):
        part = (_col(c) >= F.lit(dt.date(y, 1, 1))) & (_col(c) < F.lit(dt.date(y + 1, 1, 1)))
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)
