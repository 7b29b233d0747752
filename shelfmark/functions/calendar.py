"""Calendar arithmetic on zone-less wall clocks (TIMESTAMP_NTZ) and instants.

Library times are wall clocks without a zone. None of these expressions depend
on the session time zone: NTZ arithmetic is zone-free, and the one conversion
to an instant names its zone explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
LIBRARY_ZONE = "Asia/Jakarta"


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``'yyyy-MM-dd HH:mm:ss'`` text."""
    return F.lit(text).cast("timestamp_ntz")


def epoch() -> Column:
    """1970-01-01 00:00:00 as a wall clock: the watermark of an empty table."""
    return ntz(EPOCH_TEXT)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Year boundaries crossed from ``birth`` to ``as_of``; birthdays are ignored.

    Someone born 2000-12-31 is 25 on 2025-02-02.
    """
    return (F.year(as_of) - F.year(birth)).cast("long")


def days_crossed(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end``; time of day is ignored.

    23:30 to 00:30 on the next day is 1; negative when ``end`` is earlier.
    """
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``'Sunday'``; NULL stays NULL."""
    return F.date_format(ts, "EEEE")


def wall_clock_to_instant(ts: Column, zone: str = LIBRARY_ZONE) -> Column:
    """Read a zone-less wall clock as local time in ``zone``; return the instant.

    Built field by field so the session time zone cannot shift it.
    """
    seconds = F.extract(F.lit("SECOND"), ts)
    return F.make_timestamp_ltz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), seconds, F.lit(zone))


def shift_days(ts: Column, days: Column) -> Column:
    """``ts`` plus ``days`` whole days, keeping the time of day."""
    return ts + F.make_dt_interval(days.cast("long"))


def format_seconds(ts: Column) -> Column:
    """Text ``'yyyy-MM-dd HH:mm:ss'`` of a wall clock, fractions cut off. Formatting by
    pattern would pass through the session's time zone and shift hours it skips."""
    return F.substring(ts.cast("string"), 1, 19)


def instant_in_zone(utc_text: str, zone: str = LIBRARY_ZONE) -> Column:
    """The wall clock in ``zone`` at an instant given as UTC text ``'yyyy-MM-dd HH:mm:ss'``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz(utc_text))


def today_in_zone(zone: str = LIBRARY_ZONE) -> Column:
    """The current wall clock in ``zone`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(zone), F.localtimestamp())
