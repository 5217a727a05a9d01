"""Strict date and timestamp parsing for the text dates of landed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaloom.functions.text import col_

# year-month-day with a 4-digit year and 1 or 2 digit month and day; nothing else.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# ISO date-time: date, optionally ' ' or 'T' + HH:mm[:ss], optionally 'Z' or +hh:mm / -hh:mm.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_day(c: Column | str) -> Column:
    """Parse 'yyyy-M-d' text to a DATE.

    Zero dates ('0000-00-00', '0000-01-01'), year 0, impossible calendar days, partial
    dates, trailing times, '' and NULL all give NULL.
    """
    c = col_(c)
    ok = c.rlike(DAY_PATTERN) & (F.substring(c, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(c, "yyyy-M-d"))


def parse_instant(c: Column | str) -> Column:
    """Parse ISO date-time text to a UTC TIMESTAMP_NTZ.

    A value without a zone is UTC; 'Z' and numeric offsets are converted to UTC.
    Compact forms, words, year 0, impossible dates or times, '' and NULL give NULL.
    The shape is checked with one regex; the zone then sits at a fixed position.
    """
    c = col_(c)
    zone_at = F.when(F.substring(c, 17, 1) == ":", 20).otherwise(17)
    local = F.substring(c, F.lit(1), zone_at - 1).try_cast("timestamp_ntz")
    zone = F.substring(c, zone_at, F.lit(6))
    offset_min = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    return F.when(
        c.rlike(INSTANT_PATTERN) & (F.substring(c, 1, 4) != "0000"),
        F.when(zone.startswith("-"), F.timestamp_add("MINUTE", offset_min, local))
        .when(zone.startswith("+"), F.timestamp_add("MINUTE", -offset_min, local))
        .otherwise(local),
    )


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no session time zone involved)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_(c).cast("timestamp_ntz"))
