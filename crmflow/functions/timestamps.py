"""ISO-8601 instants and epoch times as UTC wall-clock ``timestamp_ntz`` values.

Landed records write instants as ``2024-03-20T03:28:48.826Z`` or with an
offset such as ``+02:00``. A strict pattern guards the cast, because Spark's
string-to-timestamp cast also accepts partial text such as ``2024``; the cast
itself then rejects impossible calendar values such as February 30th.
Instants are turned into UTC wall-clock time by adding microseconds to the
epoch, never through the session time zone, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time with an optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999  # years 1 to 9999


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def iso_micros(col) -> Column:
    """ISO-8601 text to microseconds since the epoch, a sortable instant; NULL if invalid."""
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.unix_micros(c.try_cast("timestamp")))


def micros_to_utc_ntz(micros) -> Column:
    """Microseconds since the epoch to UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", _c(micros), _epoch_ntz())


def iso_to_utc_ntz(col) -> Column:
    """ISO-8601 text to UTC wall-clock ``timestamp_ntz``; empty or invalid text gives NULL."""
    return micros_to_utc_ntz(iso_micros(col))


def millis_to_utc_ntz(col) -> Column:
    """Epoch milliseconds (bigint) to UTC wall-clock ``timestamp_ntz``; NULL outside the years 1 to 9999."""
    valid = F.when(_c(col).between(FIRST_MILLIS, LAST_MILLIS), _c(col))
    return F.timestamp_add("MILLISECOND", valid, _epoch_ntz())


def ntz_diff_seconds(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` (both ``timestamp_ntz``), with fraction."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)) / F.lit(1_000_000.0)
