"""Time handling: ISO-8601 text to UTC instants, and UTC calendar dates.

Every expression here is independent of ``spark.sql.session.timeZone`` for
text that carries an offset, because alerts carry local offsets such as
``-05:00`` or ``+10:00`` while all storage and reporting is in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# A full date and time of day, with an offset or none. Spark alone would also
# read "10:30" (as today), "2026" and zone names.
_FULL_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?\s*(Z|[+-]\d{1,2}(:?\d{2})?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset (``Z``, ``-05:00``, ``+10:00``) to a UTC
    instant. NULL, empty or invalid text, impossible dates and texts without a
    full date and time included, give NULL instead of an error."""
    return F.when(_col(text).rlike(_FULL_TIME), F.try_to_timestamp(_col(text)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: _dt.date) -> Column:
    """Literal instant of 00:00 UTC on ``day``."""
    return F.lit(_dt.datetime.combine(day, _dt.time(), tzinfo=_dt.timezone.utc))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double (microsecond exact)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_instant(value: _dt.datetime | str) -> _dt.datetime:
    """Accept an aware ``datetime`` or ISO text; naive values are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value
