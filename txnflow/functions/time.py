"""Event-time parsing and UTC day derivation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event times accepted, in full: a date, 'T' or one space, a time to
# the second, an optional fraction of 1 to 6 digits, then optionally 'Z' or a
# +HH:MM / -HH:MM offset.  Text without an offset is UTC.
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX_REGEX = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The instant an ISO-8601 event time denotes, or null when it does not parse.

    The text must match :data:`EVENT_TIME_REGEX` in full; a bare time, slashes,
    words or empty text give null.  Zone-less text is read as UTC whatever the
    session time zone is, and impossible dates (February 30th) give null.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX_REGEX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_REGEX), zoned.try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant as ``yyyy-MM-dd`` text, null for null.

    Computed from the microseconds since the epoch, so it does not depend on the
    session time zone.
    """
    micros = F.unix_micros(_col(ts))
    day = F.lit(_MICROS_PER_DAY)
    days = F.call_function("div", micros - F.pmod(micros, day), day).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_today() -> Column:
    """Today's UTC date as ``yyyy-MM-dd`` text, fixed for the whole query."""
    return utc_day(F.current_timestamp())


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 instants such as ``2026-03-05T03:46:20+00:00``; null otherwise."""
    return parse_event_time(text)
