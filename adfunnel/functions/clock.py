"""Event-time helpers; `ct` is epoch milliseconds in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_HOUR = 3_600_000
_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ct: Column | str = "ct") -> Column:
    """Calendar date (UTC) of an epoch-millisecond time, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(ct) / _MS_PER_DAY).cast("int"))


def utc_hour(ct: Column | str = "ct") -> Column:
    """Hour of day (0-23, UTC) of an epoch-millisecond time."""
    return F.pmod(F.floor(_col(ct) / _MS_PER_HOUR), F.lit(24)).cast("int")


def hour_start_ms(ct: Column | str = "ct") -> Column:
    """The epoch-millisecond start of the UTC hour holding `ct`."""
    return (F.floor(_col(ct) / _MS_PER_HOUR) * _MS_PER_HOUR).cast("long")
