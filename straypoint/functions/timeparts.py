"""Time-zone independent calendar parts of timestamps (always UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds (a long)."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def whole_seconds(micros: Column) -> Column:
    """Microseconds as whole seconds, rounded down."""
    return F.floor(micros / F.lit(1_000_000))
