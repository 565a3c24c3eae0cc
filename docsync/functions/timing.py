"""Event-time helpers for timestamps stored without a time zone.

Structured Streaming watermarks need TIMESTAMP (an instant), while the tables
store wall-clock TIMESTAMP_NTZ values. ``event_time`` reads the wall clock as
UTC, so day windows line up with calendar days as stored, whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_DAY_MICROS = 86_400_000_000


def event_time(ntz: str) -> Column:
    """The instant whose UTC wall clock equals the stored value."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{ntz}`)"))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_DAY_MICROS)).cast("int"))
